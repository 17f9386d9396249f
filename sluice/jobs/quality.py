"""Quality jobs over the typed tables and the rule table (``quality_rules``).

Rules on ``trips``, ``staff``, ``price_obs`` and ``member_docs`` are checked;
``reference`` rules may point at those tables or at ``zones`` and ``stores``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from sluice.jobs.catalog import table
from sluice.operators import quality
from sluice.operators.reconcile import control_totals
from sluice.operators.suggest import suggest_rules
from sluice.sinks.files import write_files, write_observed

CHECKED_TABLES = ("trips", "staff", "price_obs", "member_docs")
REFERENCE_TABLES = CHECKED_TABLES + ("zones", "stores")


def _tables(spark, tables_dir, names):
    return {n: table(spark, tables_dir, n) for n in names}


def report(spark: SparkSession, tables_dir: str, kinds=None, tables=CHECKED_TABLES) -> DataFrame:
    """``(rule_id, failed, total)`` for the rules of ``kinds`` on ``tables``."""
    rules = quality.load_rules(table(spark, tables_dir, "quality_rules"), tables, kinds)
    checked = _tables(spark, tables_dir, sorted({r.table_name for r in rules}))
    refs = _tables(spark, tables_dir, REFERENCE_TABLES)
    return quality.quality_report(checked, rules, refs)


def completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or blank values per ``not_null`` rule."""
    return report(spark, tables_dir, quality.COMPLETENESS)


def consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys, orphan references and ordering violations per rule."""
    return report(spark, tables_dir, quality.CONSISTENCY)


def accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside a range, a set, a pattern or a type, per rule."""
    return report(spark, tables_dir, quality.ACCURACY)


def alert_thresholds(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One alert per rule whose failure rate exceeds its threshold.

    With ``target`` the alerts are also written there as JSON lines.
    """
    alerts = quality.alerts(report(spark, tables_dir), table(spark, tables_dir, "quality_rules"))
    if target is not None:
        write_files(alerts, target, "json")
    return alerts


@dataclass(frozen=True)
class LoadResult:
    loaded: int
    quarantined: int


def validate_and_load_trips(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    report_target: str,
    alerts_target: str,
) -> LoadResult:
    """Flag every trip against its rules; load passing rows, quarantine the rest.

    Each row gets ``passed`` (no rule of severity ``error`` failed) and
    ``failed_rules`` (sorted ids of the rules it fails). The flagged rows are
    written once, partitioned by ``passed``: ``output/passed=true`` is the
    loaded table and ``output/passed=false`` the quarantine. The per-rule
    failure counts are observed by the write tasks themselves, so the input
    is scanned and evaluated a single time, nothing is cached and nothing is
    read back; only the small report (one row per rule) is built afterwards.
    """
    rules_df = table(spark, tables_dir, "quality_rules")
    rules = quality.load_rules(rules_df, ("trips",))
    refs = _tables(spark, tables_dir, REFERENCE_TABLES)
    flagged = quality.flag_rows(table(spark, tables_dir, "trips"), rules, refs)
    metrics = {"loaded": F.count_if("passed")}
    metrics.update({f"r{r.rule_id}": F.count_if(F.array_contains("failed_rules", r.rule_id)) for r in rules})
    seen = write_observed(flagged, output, "parquet", metrics, partition_by=["passed"])
    rows = [(r.rule_id, int(seen[f"r{r.rule_id}"]), int(seen["rows"])) for r in rules]
    rule_report = spark.createDataFrame(rows, quality.REPORT_SCHEMA)
    write_files(rule_report, report_target, "json", single_file=True)
    report_back = spark.read.schema(quality.REPORT_SCHEMA).json(report_target)
    write_files(quality.alerts(report_back, rules_df), alerts_target, "json", single_file=True)
    return LoadResult(int(seen["loaded"]), int(seen["rows"]) - int(seen["loaded"]))


def reconcile_trip_load(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Rows and money of the trip feed per pickup day, beside what ``validate_and_load_trips`` wrote to ``output``."""
    trips = table(spark, tables_dir, "trips")
    # The folder names of ``passed`` are read as booleans, whichever outcomes there are.
    schema = StructType([*trips.schema.fields, StructField("passed", BooleanType())])
    written = spark.read.schema(schema).parquet(output)
    outputs = {"read": trips, "loaded": written.filter("passed"), "quarantined": written.filter("not passed")}
    return control_totals(outputs, F.to_date("pickup_at"), F.col("total")).withColumnRenamed("group", "pickup_date")


def suggest_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that nearly all rows of the typed tables keep to, as a start for tables without any."""
    rules = [suggest_rules(t).select(F.lit(n).alias("table_name"), "*") for n, t in _tables(spark, tables_dir, CHECKED_TABLES).items()]
    return reduce(DataFrame.unionByName, rules)
