"""Tables built from repeated deliveries: the latest row of each key, or all its versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import col


def latest(rows: DataFrame, keys: list[str], order: list[Column | str], fields: list[str]) -> DataFrame:
    """One row for each key: ``fields`` of the row that comes last by ``order``, where null comes first.

    Rows are compared while they are read, so a key that recurs in every
    delivery sends one row per task.
    """
    newest = F.max_by(F.struct(*(col(c) for c in fields)), F.struct(*order))
    return rows.groupBy(*(col(k) for k in keys)).agg(newest.alias("__row")).select(*(col(k) for k in keys), "__row.*")


def versions(rows: DataFrame, keys: list[str], since: str, order: list[str], fields: list[str]) -> DataFrame:
    """The versions of each key with their periods of validity.

    ``rows`` holds the state of each key in each delivery that names it;
    deliveries follow ``order``. A delivery starts a new version if any of
    ``fields`` differs from the version before, null being a value like any
    other. Adds ``version`` (from 1), ``valid_from`` (the delivery's ``since``),
    ``valid_to`` (null for the last) and ``is_current``.
    """
    in_order = Window.partitionBy(*keys).orderBy(*order)
    state = F.struct(*(col(c) for c in fields))
    changed = rows.withColumn("__before", F.lag(state).over(in_order)).filter(~state.eqNullSafe(F.col("__before")))
    until = F.lead(since).over(in_order)
    numbered = changed.withColumns({"version": F.row_number().over(in_order), "valid_to": until, "is_current": F.lead(F.lit(True)).over(in_order).isNull()})
    return numbered.select(*keys, "version", F.col(since).alias("valid_from"), "valid_to", "is_current", *(col(c) for c in fields))
