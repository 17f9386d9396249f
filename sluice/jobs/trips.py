"""Jobs over the monthly trip feed (``trips``) and its zone lookup (``zones``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.catalog import table
from sluice.operators import steps
from sluice.operators.dedupe import dedupe_rows
from sluice.operators.profile import profile_columns
from sluice.operators.ranking import attach_names, in_year, top_n_by_sum


def scan_parquet_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its stored columns and types."""
    return table(spark, tables_dir, "trips")


def filter_rows_equal(
    spark: SparkSession, tables_dir: str, column: str = "store_fwd", value: str = "Y"
) -> DataFrame:
    """Trips whose ``column`` equals ``value`` exactly (pushed into the scan)."""
    return steps.filter_equal(table(spark, tables_dir, "trips"), column, value)


def select_columns(
    spark: SparkSession, tables_dir: str, columns=("PU_ZONE", "total", "pickup_at")
) -> DataFrame:
    """The named trip columns, matched case-insensitively, named as typed."""
    return steps.select_columns(table(spark, tables_dir, "trips"), list(columns))


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct trip row once."""
    return dedupe_rows(table(spark, tables_dir, "trips"))


def top_pickup_zones_year(spark: SparkSession, tables_dir: str, year: int = 2026, n: int = 10) -> DataFrame:
    """Pickup zones ranked by summed ``total`` within ``year``; refunds subtract."""
    trips = table(spark, tables_dir, "trips")
    top = top_n_by_sum(
        trips, "pu_zone", F.col("total"), n, where=in_year(F.col("pickup_at"), year)
    )
    zones = table(spark, tables_dir, "zones")
    return attach_names(top, zones.withColumnRenamed("zone_id", "pu_zone"), "pu_zone", "zone_name").select(
        "pu_zone", "zone_name", "revenue"
    )


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and approximate distinct values of every trip column."""
    return profile_columns(table(spark, tables_dir, "trips"))


# Expected results, as DuckDB SQL over the same tables.
ALL_TRIPS_SQL = "SELECT * FROM trips"

TRIPS_STORED_FORWARD_SQL = "SELECT * FROM trips WHERE store_fwd = 'Y'"

TRIP_ZONE_TOTAL_TIME_SQL = 'SELECT pu_zone AS "PU_ZONE", total, pickup_at FROM trips'

DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM trips"

TOP_PICKUP_ZONES_2026_SQL = """
SELECT t.pu_zone, z.zone_name, t.revenue
FROM (
    SELECT pu_zone, CAST(SUM(CAST(total AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS revenue
    FROM trips
    WHERE pickup_at >= TIMESTAMP '2026-01-01 00:00:00' AND pickup_at < TIMESTAMP '2027-01-01 00:00:00'
    GROUP BY pu_zone
    ORDER BY revenue DESC, pu_zone
    LIMIT 10
) t
LEFT JOIN zones z ON z.zone_id = t.pu_zone
"""
