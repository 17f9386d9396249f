"""Contiguous shards of nearly equal size in bytes.

Rows are put in a global order, spread over range partitions. The totals of
these partitions, one row each, give every partition its place in the global
prefix sum, so a row knows how many bytes lie before it without any task
seeing more than its own range. The total is then cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import col, stored, without


def shard_by_size(rows: DataFrame, shards: int, size: str, order_by: list[str]) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps in
    each shard) to every row.

    Rows keep the order of ``order_by`` across shards. A row belongs to the
    shard in which its middle byte falls, so a shard misses its target by less
    than the largest row. A null size counts as 0; if all sizes are 0, all rows
    go to shard 0. Repeated rows are rows of their own. Existing columns named
    ``shard`` or ``slot`` are replaced. An empty table gives no rows.
    """
    rows = without(rows, "shard", "slot")
    names = rows.columns
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [col(c) for c in order_by]
    laid_out = stored(
        rows.repartitionByRange(width, *order)
        .sortWithinPartitions(*order)
        .select(
            F.struct(*(col(c) for c in names)).alias("row"),
            F.coalesce(col(size).cast("bigint"), F.lit(0)).alias("size"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("position"),
        ),
        "shard-order",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for each range partition.
    parts = (
        laid_out.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(everything).alias("total"),
        )
    )
    so_far = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        laid_out.withColumn("up_to", F.sum("size").over(so_far))
        .withColumn("nth", F.count(F.lit(1)).over(so_far))
        .join(F.broadcast(parts), "part")
        .withColumn("middle", 2 * (F.col("bytes_before") + F.col("up_to")) - F.col("size"))
        .withColumn("shard", F.expr(f"cast(least({shards - 1}, middle * {shards} div (2 * greatest(total, 1))) as int)"))
        .withColumn("place", F.col("rows_before") + F.col("nth"))
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as its own ``shard=<n>`` folder of Parquet files."""
    sharded.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)
