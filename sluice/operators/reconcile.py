"""Control totals that prove a load complete, and differences between two copies of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import col
from sluice.functions.storage import stored

CENTS = "decimal(18,2)"


def control_totals(outputs: dict[str, DataFrame], group: Column, amount: Column) -> DataFrame:
    """``rows_<name>`` and ``amount_<name>`` of each output, side by side per ``group``.

    Amounts are rounded to cents one by one. A group that an output lacks has
    zeros there. Each output is read once and summed up before the totals meet.
    """
    totals = None
    for name, rows in outputs.items():
        own = rows.groupBy(group.alias("group")).agg(
            F.lit(name).alias("output"), F.count(F.lit(1)).alias("n"), F.sum(amount.cast(CENTS)).alias("total")
        )
        totals = own if totals is None else totals.unionByName(own)
    of = lambda name, value: F.sum(F.when(F.col("output") == name, F.col(value)))
    return totals.groupBy("group").agg(
        *(F.coalesce(of(name, "n"), F.lit(0)).alias(f"rows_{name}") for name in outputs),
        *(F.coalesce(of(name, "total"), F.lit(0)).cast(CENTS).alias(f"amount_{name}") for name in outputs),
    )


def _summed_up(rows: DataFrame, width: int) -> DataFrame:
    """For each range of keys the number of rows and two sums over hashes of them."""
    # Nulls leave a hash as it is, so where they stand is hashed as well.
    parts = [*(col(c) for c in rows.columns), *(col(c).isNull() for c in rows.columns)]
    hashes = [F.sum(F.xxhash64(F.lit(i), *parts).cast("decimal(38,0)")).alias(f"h{i}") for i in (1, 2)]
    return rows.groupBy(F.floor(col(rows.columns[0]) / width).alias("range")).agg(F.struct(F.count(F.lit(1)), *hashes).alias("sums"))


def differing_ranges(original: DataFrame, copy: DataFrame, width: int) -> DataFrame:
    """The key ranges in which two tables differ. Only one row for each range meets its counterpart."""
    theirs = _summed_up(copy, width).withColumnRenamed("sums", "other")
    return _summed_up(original, width).join(theirs, "range", "full").filter("not (sums <=> other)").select("range")


def differences(original: DataFrame, copy: DataFrame, key: str, width: int = 1000) -> DataFrame:
    """Every key whose row is missing, surplus or different in a copy of a table.

    ``key`` is an integer column without repeats or nulls. ``change`` is
    ``removed`` (only in the original), ``added`` (only in the copy) or
    ``changed``, and ``changed_columns`` names the columns that differ, in table
    order. Null equals null and nothing else. Ranges of ``width`` keys with equal
    sums are settled without a join; the rows of the others are compared.
    """
    names = [key, *(c for c in original.columns if c != key)]
    original, copy = original.select(*(col(c) for c in names)), copy.select(*(col(c) for c in names))
    ranges = stored(differing_ranges(original, copy, width), "differing-ranges")

    def suspects(rows: DataFrame, side: str) -> DataFrame:
        near = rows.withColumn("range", F.floor(col(key) / width)).join(ranges, "range", "left_semi")
        return near.select(col(key).alias("key"), F.struct(*(col(c) for c in names)).alias(side))

    both = suspects(original, "old").join(suspects(copy, "new"), "key", "full")
    differs = F.array_compact(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in original.columns if c != key)))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    found = both.select(F.col("key").alias(key), change.alias("change"), differs.alias("differs"))
    none = F.array().cast("array<string>")
    return found.filter((F.col("change") != "changed") | (F.size("differs") > 0)).select(
        key, "change", F.when(F.col("change") == "changed", F.col("differs")).otherwise(none).alias("changed_columns")
    )
