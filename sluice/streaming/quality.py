"""Running quality-rule counts over a stream.

Every micro-batch is evaluated with the batch rule machinery and its partial
counts are written to a state folder under ``batch_id=<n>``, replaced if the
batch is replayed; the running report is the sum of all partials. Row-level
and ``reference`` counts simply add up. ``unique`` cannot be added per batch
(a value may repeat across batches), so for those rules each batch stores its
per-value row counts and the report combines them across batches.

The partial tables are small: one row per rule and batch, plus one row per
distinct value and batch for ``unique`` rules.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import col
from sluice.operators import quality
from sluice.streaming.ingest import StreamRun, run_available


def _counts_dir(state: str) -> str:
    return f"{state.rstrip('/')}/counts"


def _values_dir(state: str, rule_id: int) -> str:
    return f"{state.rstrip('/')}/values/rule_id={rule_id}"


def track_rule_counts(
    stream: DataFrame, rules: list[quality.Rule], refs: dict, state: str, checkpoint: str
) -> StreamRun:
    """Consume the stream, adding each batch's partial rule counts to ``state``."""
    additive = [r for r in rules if r.rule_kind != "unique"]
    unique = [r for r in rules if r.rule_kind == "unique"]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if additive:
                part = quality.table_report(batch, additive, refs)
                part.write.mode("overwrite").parquet(f"{_counts_dir(state)}/batch_id={batch_id}")
            for r in unique:
                values = batch.groupBy(col(r.column_name).alias("value")).agg(
                    F.count(F.lit(1)).alias("n")
                )
                values.write.mode("overwrite").parquet(f"{_values_dir(state, r.rule_id)}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return run_available(writer)


def running_report(spark: SparkSession, rules: list[quality.Rule], state: str) -> DataFrame:
    """``(rule_id, failed, total)`` over everything consumed so far."""
    parts = []
    if any(r.rule_kind != "unique" for r in rules):
        counts = spark.read.schema(quality.REPORT_SCHEMA + ", batch_id bigint").parquet(_counts_dir(state))
        parts.append(
            counts.groupBy("rule_id").agg(
                F.sum("failed").cast("bigint").alias("failed"), F.sum("total").cast("bigint").alias("total")
            )
        )
    for r in rules:
        if r.rule_kind != "unique":
            continue
        values = spark.read.parquet(_values_dir(state, r.rule_id))
        per_value = values.groupBy("value").agg(F.sum("n").alias("n"))
        fail = F.col("value").isNotNull() & (F.col("n") > 1)
        parts.append(
            per_value.agg(
                F.lit(r.rule_id).cast("int").alias("rule_id"),
                F.coalesce(F.sum(F.when(fail, F.col("n"))), F.lit(0)).cast("bigint").alias("failed"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
