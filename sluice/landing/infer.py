"""Report the column types a family of CSV files supports.

Each column gets the first type of the ladder ``int, bigint, double, boolean,
date, timestamp, string`` that every non-empty value of the column, across all
files, converts to. The check is one aggregation over text fields: for every
column and candidate type a boolean "all values convert" (``bool_and``), so
the work is a single scan with per-task partial results, unlike Spark's
schema inference, which also widens types (to decimal, say) in ways a report
of convertibility should not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import col

LADDER = ("int", "bigint", "double", "boolean", "date", "timestamp", "string")

_DATE = r"^\d{4}-\d{2}-\d{2}$"
# A full ISO date, optionally with a time: Spark's cast alone would also take
# partial values such as "2025-01" (a period, not an instant).
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$"


def converts(v: Column, type_name: str) -> Column:
    """True when the text ``v`` converts to ``type_name``."""
    if type_name in ("int", "bigint", "double"):
        return v.try_cast(type_name).isNotNull()
    if type_name == "boolean":
        return F.lower(F.trim(v)).isin("true", "false")
    if type_name == "date":
        return F.trim(v).rlike(_DATE) & v.try_cast("date").isNotNull()
    if type_name == "timestamp":
        return F.trim(v).rlike(_TIMESTAMP) & v.try_cast("timestamp").isNotNull()
    return F.lit(True)


def infer_types(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: position (from 1), column_name, spark_type."""
    aggs = []
    for i, name in enumerate(columns):
        v = col(name)
        present = v.isNotNull() & (v != "")
        for t in LADDER[:-1]:
            aggs.append(F.bool_and(~present | converts(v, t)).alias(f"c{i}_{t}"))
        aggs.append(F.count_if(present).alias(f"c{i}_n"))
    one = records.agg(*aggs)
    entries = []
    for i, name in enumerate(columns):
        pick = F.when(F.col(f"c{i}_n") == 0, F.lit("string"))
        for t in LADDER[:-1]:
            pick = pick.when(F.coalesce(F.col(f"c{i}_{t}"), F.lit(True)), F.lit(t))
        pick = pick.otherwise(F.lit("string"))
        entries.append(
            F.struct(
                F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), pick.alias("spark_type")
            )
        )
    return one.select(F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.position").cast("int").alias("position"), "e.column_name", "e.spark_type"
    )
