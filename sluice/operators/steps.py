"""Reshaping steps applied between the source and the target of a job.

Each step is a plain DataFrame transformation, so Catalyst can push filters
and column pruning down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _resolve(df: DataFrame, name: str) -> str:
    """The column of ``df`` that ``name`` designates, ignoring case.

    A name with a dot addresses a struct field, as in Spark; a top-level
    column whose name holds a dot wins over that reading.
    """
    by_lower = {c.lower(): c for c in df.columns}
    hit = by_lower.get(name.lower())
    if hit is not None:
        return "`" + hit.replace("`", "``") + "`"
    head = name.split(".", 1)[0]
    if head.lower() in by_lower:
        return name
    raise ValueError(f"unknown column: {name!r}; available: {df.columns}")


def select_columns(df: DataFrame, columns) -> DataFrame:
    """Keep the named columns in the order given, named as typed.

    Names match case-insensitively. An empty list or an unknown name is an
    error raised before anything runs.
    """
    columns = list(columns or [])
    if not columns:
        raise ValueError("select needs at least one column")
    return df.select(*[F.col(_resolve(df, c)).alias(c) for c in columns])


def _check_limit(n) -> int:
    n = int(n)
    if n < 0:
        raise ValueError(f"limit must be >= 0, got {n}")
    return n


def limit_rows(df: DataFrame, n, order_by=None) -> DataFrame:
    """At most ``n`` rows; the first ``n`` by ``order_by`` (ascending) when given.

    With keys Spark plans a top-k (a bounded heap per task, then a merge), not
    a full sort. Without keys which rows are kept is up to the engine.
    """
    n = _check_limit(n)
    if order_by:
        keys = [F.col(_resolve(df, k)).asc_nulls_first() for k in order_by]
        return df.orderBy(*keys).limit(n)
    return df.limit(n)


def limit_select(df: DataFrame, n, columns, order_by=None) -> DataFrame:
    """Limit, then project: ``select_columns(limit_rows(df, n, order_by))``."""
    columns = list(columns or [])
    for c in columns:
        _resolve(df, c)
    return select_columns(limit_rows(df, n, order_by), columns)


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls drop out."""
    return df.filter(F.col(_resolve(df, column)) == F.lit(value))


def distinct_rows(df: DataFrame, columns=None) -> DataFrame:
    """Distinct combinations of ``columns`` (all columns when omitted).

    Null is a value of its own. The aggregation is partial per task before
    the shuffle, so heavily repeated values collapse map-side.
    """
    if columns:
        df = select_columns(df, columns)
    return df.distinct()


def apply_steps(df: DataFrame, steps) -> DataFrame:
    """Apply a list of step objects from a job spec, in order.

    Supported: ``{"op": "select", "columns": [...]}``,
    ``{"op": "limit", "n": N, "orderBy": [...]}``,
    ``{"op": "limit_select", "n": N, "columns": [...], "orderBy": [...]}``,
    ``{"op": "filter", "column": c, "value": v}`` and
    ``{"op": "distinct", "columns": [...]}``.
    """
    for step in steps or []:
        op = str(step.get("op", "")).lower()
        if op == "select":
            df = select_columns(df, step.get("columns"))
        elif op == "limit":
            df = limit_rows(df, step.get("n"), step.get("orderBy"))
        elif op == "limit_select":
            df = limit_select(df, step.get("n"), step.get("columns"), step.get("orderBy"))
        elif op == "filter":
            df = filter_equal(df, step["column"], step.get("value"))
        elif op == "distinct":
            df = distinct_rows(df, step.get("columns"))
        else:
            raise ValueError(f"unknown step: {step!r}")
    return df
