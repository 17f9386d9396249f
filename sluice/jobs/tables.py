"""Reshaping jobs on typed tables: limits and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.catalog import table
from sluice.operators import steps


def limit_rows(
    spark: SparkSession, tables_dir: str, n: int = 1000, order_by=("observed_at", "obs_id")
) -> DataFrame:
    """The first ``n`` price observations by ``order_by`` (a top-k, not a sort)."""
    return steps.limit_rows(table(spark, tables_dir, "price_obs"), n, list(order_by or []))


def limit_then_select(
    spark: SparkSession, tables_dir: str, n: int = 50, columns=("staff_id", "dept"), order_by=("staff_id",)
) -> DataFrame:
    """The first ``n`` staff by ``order_by``, then the named columns."""
    return steps.limit_select(table(spark, tables_dir, "staff"), n, list(columns), list(order_by or []))


# Expected results, as DuckDB SQL over the same tables.
FIRST_PRICE_OBSERVATIONS_SQL = "SELECT * FROM price_obs ORDER BY observed_at, obs_id LIMIT 1000"

FIRST_STAFF_DEPARTMENTS_SQL = "SELECT staff_id, dept FROM staff ORDER BY staff_id LIMIT 50"
