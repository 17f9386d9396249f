"""Exact de-duplication of documents, with frequent texts settled map-side.

Copies of one text can make up a large part of a crawl, and a plain shuffle on
the digest sends all of them to one task. Here a Misra-Gries summary (Spark's
frequent-items sketch) first finds the digests that may be frequent. Their
exact winners are counted in a second pass, which also discards false
positives, and broadcast: the other copies are settled where they are read.
Only digests below the frequency limit are shuffled, so no group that meets in
a task is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import col, text_of, without

#: Most digests that are ever broadcast, and counters that the summary keeps.
MAX_FREQUENT = 1_000
COUNTERS = 16_384


def frequent_digests(keyed: DataFrame, min_share: float) -> list[str]:
    """At most ``MAX_FREQUENT`` digests, among them all that hold over
    ``min_share`` of the rows (down to one row in ``COUNTERS``)."""
    row = keyed.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(text_sha256, {MAX_FREQUENT}, {COUNTERS})").alias("top"),
    ).first()
    return [x["item"] for x in row["top"] or [] if x["count"] > max(1, min_share * row["n"])]


def mark_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_share: float = 0.001
) -> DataFrame:
    """Every row of ``docs`` with its verdict.

    Adds ``text_sha256`` (of the text in UTF-8), ``keep_id`` (the largest
    ``doc_id`` among equal texts), ``group_size`` and ``kept``; columns of
    ``docs`` with these names are replaced. A null text counts as empty, a null
    ``doc_id`` as smaller than any other. Where rows repeat both text and
    ``doc_id``, exactly one of them is kept. An empty table gives no rows.
    """
    docs = without(docs, "text_sha256", "keep_id", "group_size", "kept")
    names = docs.columns
    keyed = docs.withColumn("text_sha256", F.sha2(text_of(text), 256))
    result = [col(c) for c in names] + [F.col(c) for c in ("text_sha256", "keep_id", "group_size", "kept")]
    same = Window.partitionBy("text_sha256")
    latest_first = same.orderBy(col(doc_id).desc_nulls_last())

    frequent = frequent_digests(keyed, min_share)
    if not frequent:
        return (
            keyed.withColumn("kept", F.row_number().over(latest_first) == 1)
            .withColumn("keep_id", F.max(col(doc_id)).over(same))
            .withColumn("group_size", F.count(F.lit(1)).over(same))
            .select(*result)
        )

    spark = docs.sparkSession
    digests = spark.createDataFrame([(d,) for d in frequent], "text_sha256 string")
    verified = (
        keyed.join(F.broadcast(digests), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max(col(doc_id)).alias("top_id"), F.count(F.lit(1)).alias("copies"))
    )
    winners = spark.createDataFrame(verified.collect(), verified.schema)
    looked_up = keyed.join(F.broadcast(winners), "text_sha256", "left")
    settled = F.col("copies").isNotNull() & ~col(doc_id).eqNullSafe(F.col("top_id"))

    removed = looked_up.filter(settled).select(
        *(col(c) for c in names),
        "text_sha256",
        F.col("top_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.lit(False).alias("kept"),
    )
    # Winners of frequent texts come along, for the case that their row is repeated.
    shuffled = (
        looked_up.filter(~settled)
        .withColumn("kept", F.row_number().over(latest_first) == 1)
        .withColumn("keep_id", F.coalesce("top_id", F.max(col(doc_id)).over(same)))
        .withColumn("group_size", F.coalesce("copies", F.count(F.lit(1)).over(same)))
        .select(*result)
    )
    return removed.unionByName(shuffled)


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``mark_duplicates`` keeps, with their own columns.

    The row with the largest ``doc_id`` stays; nulls, repeated rows and empty
    tables are read as there.
    """
    tagged = docs.select(F.struct(*(col(c) for c in docs.columns)).alias("row"), text_of(text).alias("text"), col(doc_id).alias("doc_id"))
    return mark_duplicates(tagged).filter("kept").select("row.*")
