"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.storage import stored

__all__ = ["col", "looked_up", "row_key", "stored", "text_of", "without"]


def col(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add itself."""
    taken = {n.lower() for n in names}
    return df.select(*(col(c) for c in df.columns if c.lower() not in taken))


def text_of(name: str) -> Column:
    """The text column, null read as the empty text."""
    return F.coalesce(col(name).cast("string"), F.lit(""))


def row_key(text: str, doc_id: str) -> list[Column]:
    """Columns ``k1`` and ``k2``, 128 bits that tell documents apart.

    Only rows that repeat both text and ``doc_id`` have equal keys, so no key
    is frequent in a table whose ids are unique.
    """
    return [
        F.xxhash64(col(doc_id), text_of(text)).alias("k1"),
        F.xxhash64(F.lit(1), col(doc_id), text_of(text)).alias("k2"),
    ]


#: Frequent keys that are looked up without a shuffle.
FREQUENT_KEYS = 10_000


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], count: str = "n", frequent: int = FREQUENT_KEYS) -> DataFrame:
    """``rows`` joined with the one row of ``table`` that has the same ``keys``; others drop out.

    ``table`` says in ``count`` how many rows a key has. Keys with more than
    their share, at most ``frequent`` of them, are sent to all tasks, so the
    shuffle for the rest holds no large group. ``rows`` and ``table`` are read
    twice and should be stored.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    share = F.col(count) * frequent > total
    often, rest = table.filter(share).drop(count), table.filter(~share).drop(count)
    others = rows.join(F.broadcast(often.select(*keys)), keys, "left_anti").join(rest, keys)
    return rows.join(F.broadcast(often), keys).unionByName(others)
