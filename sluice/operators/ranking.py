"""Top-N rankings over summed measures, the follow-up query of a load.

The sum is a hash aggregation with partial aggregates per task, so an entity
holding a large share of the rows is combined map-side before the shuffle.
The final order-and-limit is a top-k (a bounded heap per task, then a merge),
and names are attached after the limit, to N rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_n_by_sum(
    df: DataFrame,
    entity: str,
    measure: Column,
    n: int = 10,
    *,
    where: Column | None = None,
    precision: int = 18,
    scale: int = 2,
    value_name: str = "revenue",
) -> DataFrame:
    """The ``n`` entities with the largest sum of ``measure``.

    ``measure`` is summed as ``decimal(precision, scale)``, which keeps the
    result independent of the order rows are added in. Entities whose
    measure is only null, and a null entity, are left out. Ties are broken by
    the entity ascending.
    """
    n = int(n)
    if n < 0:
        raise ValueError("n must be >= 0")
    if where is not None:
        df = df.where(where)
    dec = f"decimal({precision},{scale})"
    sums = (
        df.where(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(F.sum(measure.cast(dec)).alias(value_name))
        .where(F.col(value_name).isNotNull())
        .select(entity, F.col(value_name).cast(dec).alias(value_name))
    )
    return sums.orderBy(F.col(value_name).desc(), F.col(entity).asc()).limit(n)


def attach_names(top: DataFrame, names: DataFrame, key: str, name_col: str, alias: str | None = None) -> DataFrame:
    """Left-join a name column onto a (small) ranking, keeping its order keys."""
    lookup = names.select(F.col(key), F.col(name_col).alias(alias or name_col))
    return top.join(lookup, key, "left")


def in_year(ts: Column, year: int) -> Column:
    """A range predicate on a timestamp for one calendar year (prunable)."""
    start = F.lit(f"{int(year):04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{int(year) + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (ts >= start) & (ts < end)
