"""Aggregates that stay up to date while a stream arrives.

Spark holds one state row for each group and keeps it in the checkpoint, so a
restarted stream goes on where it stopped. There is no watermark: a row counts
however late it arrives. Each batch writes only the groups that it changed, to
a folder named after the batch. A batch repeated after a failure replaces its
own folder, and the latest row of a group is its current value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sluice.functions.columns import col
from sluice.sinks.files import write_files
from sluice.streaming.ingest import BATCH_COLUMN, StreamRun, run_available


def track_groups(
    grouped: DataFrame, target: str, checkpoint: str, after: Callable[[DataFrame, int], None] | None = None
) -> StreamRun:
    """Run a grouped stream over everything that has arrived, and write the groups that changed to ``target``.

    ``after`` is called behind each batch with the groups as written and the batch's number.
    """

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        folder = f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
        write_files(changed, folder, "parquet", mode="overwrite")
        if after is not None:
            after(changed.sparkSession.read.schema(grouped.schema).parquet(folder), batch_id)

    writer = grouped.writeStream.outputMode("update").foreachBatch(write_changes)
    return run_available(writer.option("checkpointLocation", checkpoint))


def current_groups(spark: SparkSession, target: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current value of every group that ``track_groups`` has written; null is a key like any other."""
    written = spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])).parquet(target)
    names = [c for c in written.columns if c != BATCH_COLUMN]
    newest = written.groupBy(*keys).agg(F.max_by(F.struct(*(col(c) for c in names)), BATCH_COLUMN).alias("row"))
    return newest.select("row.*")


def revenue_by_borough_and_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per borough of pickup and hour, for a table or a stream of trips.

    Trips from unknown zones share a null borough. Totals are rounded to cents
    one by one; refunds subtract.
    """
    boroughs = zones.groupBy(F.col("zone_id").alias("pu_zone")).agg(F.min("borough").alias("borough"))
    at = F.col("pickup_at")
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
    return (
        trips.join(boroughs, "pu_zone", "left")
        .groupBy("borough", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("total").cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"))
    )


#: A monthly mean that moves by more than this share raises an alert.
PRICE_MOVE = 0.05


def prices_by_month(observations: DataFrame) -> DataFrame:
    """Each item's mean price per month, for a table or a stream of observations.

    An observation sent again under a new ``obs_id`` counts once, prices of 0 or
    less not at all. A stream remembers every observation for this.
    """
    fields = [c for c in observations.columns if c != "obs_id"]
    counted = observations.filter("price_cents > 0").dropDuplicates(fields)
    return counted.groupBy("item_code", F.trunc("observed_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("price_cents").alias("avg_price")
    )


def with_previous_price(months: DataFrame) -> DataFrame:
    """Add ``previous_avg``, the mean of the item's latest earlier month."""
    return months.withColumn("previous_avg", F.lag("avg_price").over(Window.partitionBy("item_code").orderBy("month")))


def track_prices(observations: DataFrame, target: str, alerts: str, checkpoint: str) -> StreamRun:
    """Keep monthly prices up to date in ``target``, and write a line to ``alerts`` when one moves.

    After each batch, the changed months and those that follow them are compared
    with the month before.
    """
    spark, grouped = observations.sparkSession, prices_by_month(observations)

    def alert(changed: DataFrame, batch_id: int) -> None:
        items = changed.select("item_code").distinct()
        months = current_groups(spark, target, grouped.schema, ["item_code", "month"]).join(items, "item_code", "left_semi")
        marked = with_previous_price(months).join(changed.select("item_code", "month", F.lit(True).alias("new")), ["item_code", "month"], "left")
        news = F.coalesce("new", F.lag("new").over(Window.partitionBy("item_code").orderBy("month")), F.lit(False))
        moved = F.abs(F.col("avg_price") / F.col("previous_avg") - 1) > PRICE_MOVE
        found = marked.withColumn("news", news).filter(F.col("news") & moved)
        write_files(found.drop("new", "news"), f"{alerts.rstrip('/')}/{BATCH_COLUMN}={batch_id}", "json", mode="overwrite")

    return track_groups(grouped, target, checkpoint, after=alert)
