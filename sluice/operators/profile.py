"""Column profiles for ingestion reports: rows, nulls, approximate distinct values.

All columns are profiled in one aggregation over one scan. Distinct values
come from HyperLogLog sketches (Apache DataSketches, ``hll_sketch_agg``),
built per task and merged, so memory stays fixed per column whatever the data
size. Values are first hashed to 64 bits, which lets one sketch type serve
every column type; small cardinalities are counted exactly by the sketch's
list and set modes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from sluice.functions.columns import col

# log2 of the sketch size. 14 gives a relative standard error of about 0.8%,
# so an error above 5% would be a six-sigma event.
DEFAULT_LG_K = 14


def _sketch_input(df: DataFrame, name: str) -> Column:
    c = col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        c = c + F.lit(0.0)  # -0.0 and 0.0 are one value
    return F.when(c.isNotNull(), F.xxhash64(c))


def profile_columns(df: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row per column: column_name, rows, nulls, distinct (approximate)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count(col(name)).alias(f"n{i}"))
        aggs.append(F.hll_sketch_agg(_sketch_input(df, name), lg_k).alias(f"d{i}"))
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").alias("filled"),
                F.hll_sketch_estimate(F.col(f"d{i}")).alias("distinct"),
            )
            for i, name in enumerate(df.columns)
        ]
    )
    return one.select(F.explode(entries).alias("e"), "__rows").select(
        F.col("e.column_name").alias("column_name"),
        F.col("__rows").cast("bigint").alias("rows"),
        (F.col("__rows") - F.col("e.filled")).cast("bigint").alias("nulls"),
        F.col("e.distinct").cast("bigint").alias("distinct"),
    )
