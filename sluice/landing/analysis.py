"""Analyses over parsed landing records: keys, orphans, rankings and rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import col
from sluice.operators import quality
from sluice.operators.ranking import attach_names, top_n_by_sum
from sluice.operators.reach import reach_all


def duplicate_keys(records: DataFrame, family: str, key_columns) -> DataFrame:
    """Key values occurring at least twice: family, key_value, occurrences.

    The key is the trimmed text of the key columns joined by ``|``; records
    with a null key part are left out. Counting is a partial aggregation, so a
    key repeated across a third of the records still ships one row per task.
    """
    parts = [F.trim(col(c).cast("string")) for c in key_columns]
    complete = None
    for p in parts:
        complete = p.isNotNull() if complete is None else complete & p.isNotNull()
    return (
        records.where(complete)
        .groupBy(F.concat_ws("|", *parts).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select(F.lit(family).alias("family"), "key_value", F.col("occurrences").cast("bigint"))
    )


def orphans(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str, ident: str) -> DataFrame:
    """Distinct (ident, child_key) whose non-null key matches no parent key."""
    keys = parents.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    rows = (
        children.where(F.col(ident).isNotNull() & F.col(child_key).isNotNull())
        .select(ident, child_key)
        .distinct()
    )
    return rows.join(keys, rows[child_key] == keys["__pk"], "left_anti")


def top_performers(perf: DataFrame, staff: DataFrame, year: int = 2025, n: int = 10) -> DataFrame:
    """The ``n`` staff with the highest revenue over the periods of ``year``.

    Revenue is parsed as a two-place decimal; text that does not parse (such
    as thousands separators) adds nothing and negative values subtract. Every
    record counts, repeats and corrections included.
    """
    revenue = F.trim(F.col("revenue")).try_cast("decimal(18,2)")
    in_year = F.trim(F.col("period")).startswith(str(int(year)))
    top = top_n_by_sum(perf, "staff_id", revenue, n, where=in_year)
    return attach_names(top, staff, "staff_id", "full_name").select("staff_id", "full_name", "revenue")


def team_revenue(results: DataFrame, staff: DataFrame, year: int = 2025) -> DataFrame:
    """What each manager's organisation brought in over the periods of ``year``.

    ``results`` holds ``staff_id``, ``period`` and ``revenue``, one row for each
    person and period. A team is everyone below a manager, at any depth, each
    person once and the manager never, even where reporting lines form a loop.
    ``levels`` counts the steps down to the member furthest away.
    """
    amount = F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    revenue = results.filter(F.col("period").startswith(str(int(year)))).groupBy("staff_id").agg(amount)
    lines = reach_all(staff.select(F.col("manager_id").alias("source"), F.col("staff_id").alias("target")))
    nothing = F.lit(0).cast("decimal(18,2)")
    teams = (
        lines.join(revenue.withColumnRenamed("staff_id", "target"), "target", "left")
        .groupBy(F.col("source").alias("staff_id"))
        .agg(
            F.count_if(F.col("steps") == 1).alias("direct_reports"),
            F.count(F.lit(1)).alias("team_size"),
            F.max("steps").alias("levels"),
            F.coalesce(F.sum("revenue").cast("decimal(18,2)"), nothing).alias("team_revenue"),
        )
    )
    people = staff.select("staff_id", "full_name").join(revenue, "staff_id", "left")
    return people.join(teams, "staff_id").select(
        "staff_id", "full_name", "direct_reports", "team_size", "levels", F.coalesce("revenue", nothing).alias("own_revenue"), "team_revenue"
    )


def record_rules_report(tables: dict, rules: list, refs: dict) -> DataFrame:
    """Rule counts over parsed text records (values as written, untrimmed)."""
    return quality.quality_report(tables, rules, refs)
