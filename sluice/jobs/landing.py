"""Jobs over the landing log (``landing_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.catalog import table
from sluice.landing.deliveries import dedupe_deliveries, delivery_lags


def dedupe_landing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: whether it is the first with its name and content."""
    return dedupe_deliveries(table(spark, tables_dir, "landing_lines"))


def landing_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between consecutive deliveries of a family, and deliveries out of name order."""
    return delivery_lags(table(spark, tables_dir, "landing_lines"))


# Expected result, as DuckDB SQL: the same by window functions over one row per file.
DELIVERY_LAG_SQL = """
WITH files AS (
    SELECT file_id, any_value(file_name) AS file_name, min(arrived_at) AS arrived_at FROM landing_lines GROUP BY file_id
), named AS (
    SELECT *, nullif(regexp_extract(file_name, '^inbound/([^/]+)/', 1), '') AS family,
           nullif(lower(regexp_extract(file_name, '\\.([^./]+)$', 1)), '') AS format
    FROM files
)
SELECT file_id, family, file_name, arrived_at,
       date_diff('microsecond', lag(arrived_at) OVER (PARTITION BY family ORDER BY arrived_at, file_id), arrived_at) / 1e6
           AS lag_seconds,
       coalesce(max(file_name) OVER (PARTITION BY family, format ORDER BY arrived_at, file_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > file_name, false) AS out_of_order
FROM named
"""


# Expected result, as DuckDB SQL: whole-file content compared directly.
FIRST_DELIVERIES_SQL = """
WITH files AS (
    SELECT file_id, any_value(file_name) AS file_name, min(arrived_at) AS arrived_at,
           string_agg(line, chr(10) ORDER BY line_no) AS content
    FROM landing_lines
    GROUP BY file_id
), firsts AS (
    SELECT file_id, file_name,
           first_value(file_id) OVER (PARTITION BY file_name, content ORDER BY arrived_at, file_id) AS first_file_id
    FROM files
)
SELECT file_id, file_name, file_id = first_file_id AS kept, first_file_id FROM firsts
"""
