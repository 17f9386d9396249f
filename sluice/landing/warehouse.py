"""Loads of landing files into warehouse tables: a history of people and a fact table of staff results.

Files are parsed once and written once, good records and rejects apart, as in
``sluice.landing.quarantine``. The warehouse table is then built from what was
written. Deliveries are told apart by ``file_id``, which the caller's
``delivery_id`` finds in a file's path, and ordered by arrival.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.columns import col
from sluice.landing import families
from sluice.landing.quarantine import GOOD
from sluice.landing.records import FILE_PATH, read_csv_records, text_schema
from sluice.operators.history import latest, versions
from sluice.sinks.files import write_observed
from sluice.sources.files import CORRUPT_COLUMN

#: Where a record stands in its file: the split, then its place in the split.
POSITION = ["split", "place"]
ARRIVAL = ["arrived_at", "file_id"]

_THOUSANDS = r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?$"
_WHITE = " \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class Load:
    """The folders of one load, and how many records it took and rejected."""

    table: str
    records: str
    good: int
    rejected: int


def _written_apart(records: DataFrame, good: Column, names: list[str], typed: list[Column], output: str) -> tuple[str, int, int]:
    """Write every record once: fields with their types where ``good``, the raw text elsewhere."""
    # Spark keeps the text of records that do not parse; others are put together again from their fields.
    raw = F.coalesce(F.col(CORRUPT_COLUMN), F.to_csv(F.struct(*(col(c) for c in names)), {"escape": '"'}))
    good = F.coalesce(good & F.col(CORRUPT_COLUMN).isNull(), F.lit(False))
    rows = records.select(*typed, FILE_PATH, "file_id", *POSITION, good.alias(GOOD), F.when(~good, raw).alias("raw"))
    path = f"{output.rstrip('/')}/records"
    seen = write_observed(rows, path, "parquet", {GOOD: F.count_if(GOOD)}, partition_by=[GOOD])
    return path, int(seen[GOOD]), int(seen["rows"]) - int(seen[GOOD])


def _text_records(spark: SparkSession, path, names: list[str], delivery_id: Column) -> DataFrame:
    records = read_csv_records(spark, path, text_schema(names), numbered=False)
    return records.select(
        "*",
        delivery_id.cast("bigint").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )


def _good(spark: SparkSession, path: str, schema: str, deliveries: DataFrame) -> DataFrame:
    """The good records of ``deliveries``, with the time each arrived."""
    layout = f"{schema}, file_id bigint, split bigint, place bigint, {GOOD} boolean"
    rows = spark.read.schema(StructType.fromDDL(layout)).parquet(path).filter(GOOD)
    return rows.join(deliveries.select("file_id", "arrived_at"), "file_id")


def load_people(spark: SparkSession, path, delivery_id: Column, deliveries: DataFrame, output: str) -> Load:
    """Load people files into a history of every person's versions.

    ``deliveries`` (``file_id``, ``arrived_at``) names the files to take;
    repeated ones are best left out. Fields keep their exact text, empty ones
    are null. A record is rejected if its number of fields is wrong or its id is
    no 64-bit integer. Of several records of a person in one delivery the last
    counts. ``output/history`` holds the table, ``output/records/good=false``
    the rejects.
    """
    names = StructType.fromDDL(families.PERSONS).fieldNames()
    fields = names[1:]
    person = F.when(F.col("id").rlike(r"^[+-]?\d+$"), F.col("id").try_cast("bigint"))
    typed = [person.alias("id"), *(F.nullif(col(c), F.lit("")).alias(c) for c in fields)]
    records = _text_records(spark, path, names, delivery_id)
    written, good, rejected = _written_apart(records, person.isNotNull(), names, typed, output)
    schema = "id bigint, " + ", ".join(f"{c} string" for c in fields)
    states = latest(_good(spark, written, schema, deliveries), ["id", *ARRIVAL], POSITION, fields)
    target = f"{output.rstrip('/')}/history"
    versions(states, ["id"], "arrived_at", ARRIVAL, fields).write.parquet(target)
    return Load(target, written, good, rejected)


PERFORMANCE_FACT = (
    "staff_id bigint, period string, region string, units int, revenue decimal(14,2), rating int, recorded_at timestamp_ntz"
)


def load_performance(
    spark: SparkSession, path, delivery_id: Column, deliveries: DataFrame, staff: DataFrame, output: str
) -> Load:
    """Load staff results into a fact table: one row for each employee and month, the latest correction.

    Fields are trimmed and converted; revenue may have thousands separators. A
    record is rejected if its number of fields is wrong, ``staff_id`` or
    ``period`` is empty, or a filled field does not convert. The latest
    ``recorded_at`` wins, then the latest delivery, then the record further down
    its file. ``output/fact`` holds the table with each employee's name and
    department, ``output/unknown_staff`` the ids that ``staff`` lacks with their
    rows, ``output/records/good=false`` the rejects.
    """
    schema = StructType.fromDDL(PERFORMANCE_FACT)
    typed, fits = [], F.col("staff_id").isNotNull()
    for field in schema.fields:
        text = F.nullif(F.trim(col(field.name), F.lit(_WHITE)), F.lit(""))
        if field.name == "revenue":
            text = F.when(text.rlike(_THOUSANDS), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)
        value = text.try_cast(field.dataType)
        typed.append(value.alias(field.name))
        fits &= value.isNotNull() if field.name in ("staff_id", "period") else text.isNull() | value.isNotNull()
    records = _text_records(spark, path, schema.fieldNames(), delivery_id)
    written, good, rejected = _written_apart(records, fits, schema.fieldNames(), typed, output)
    rows = _good(spark, written, PERFORMANCE_FACT, deliveries)
    newest = latest(rows, ["staff_id", "period"], ["recorded_at", *ARRIVAL, *POSITION], ["region", "units", "revenue", "rating", "recorded_at"])
    people = staff.select("staff_id", F.struct("full_name", "dept").alias("known"))
    target = f"{output.rstrip('/')}/fact"
    newest.join(people, "staff_id", "left").select(
        *schema.fieldNames(), F.col("known.full_name"), F.col("known.dept"), F.col("known").isNull().alias("unknown_staff")
    ).write.parquet(target)
    unknown = spark.read.parquet(target).filter("unknown_staff").groupBy("staff_id").agg(F.count(F.lit(1)).alias("rows"))
    unknown.write.parquet(f"{output.rstrip('/')}/unknown_staff")
    return Load(target, written, good, rejected)
