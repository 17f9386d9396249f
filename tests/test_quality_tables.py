"""Quality reports over the typed tables against per-rule DuckDB counts."""

import duckdb
import pytest

from sluice.jobs import quality as jobs


def _expected(tables_dir, rule):
    con = duckdb.connect()
    for name in jobs.REFERENCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    t, c, kind, arg = rule["table_name"], rule["column_name"], rule["rule_kind"], rule["rule_arg"]
    is_text = con.execute(f"SELECT typeof({c}) FROM {t} LIMIT 1").fetchone()
    is_text = bool(is_text) and is_text[0] == "VARCHAR"
    if kind == "not_null":
        cond = f"{c} IS NULL" + (f" OR regexp_full_match({c}, '\\s*')" if is_text else "")
    elif kind == "unique":
        return con.execute(
            f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        ).fetchone()[0]
    elif arg is None:
        return 0
    elif kind == "reference":
        rt, rc = arg.split(".")
        cond = f"{c} IS NOT NULL AND {c} NOT IN (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL)"
    elif kind == "range":
        lo, hi = arg.split(",")
        typ = con.execute(f"SELECT typeof({c}) FROM {t} LIMIT 1").fetchone()[0]
        if typ.startswith("TIMESTAMP"):
            lo, hi = f"TIMESTAMP '{lo}'", f"TIMESTAMP '{hi}'"
        cond = f"{c} < {lo} OR {c} > {hi}"
    elif kind == "in_set":
        values = ", ".join(f"'{v}'" for v in arg.split(","))
        cond = f"CAST({c} AS VARCHAR) NOT IN ({values})"
    elif kind == "pattern":
        cond = f"NOT regexp_full_match(CAST({c} AS VARCHAR), '{arg}')"
    elif kind == "type":
        cond = f"TRY_CAST(CAST({c} AS VARCHAR) AS {arg}) IS NULL"
    elif kind == "not_before":
        cond = f"{c} < {arg}"
    else:
        raise AssertionError(kind)
    return con.execute(f"SELECT count(*) FILTER (WHERE coalesce({cond}, false)) FROM {t}").fetchone()[0]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reports_match_duckdb(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    rules = [r.asDict() for r in spark.read.parquet(f"{tables_dir}/quality_rules.parquet").collect()
             if r.table_name in jobs.CHECKED_TABLES]
    got = {}
    for report in (jobs.completeness_report, jobs.consistency_report, jobs.accuracy_report):
        got.update({r.rule_id: (r.failed, r.total) for r in report(spark, tables_dir).collect()})
    totals = {t: spark.read.parquet(f"{tables_dir}/{t}.parquet").count() for t in jobs.CHECKED_TABLES}
    assert set(got) == {r["rule_id"] for r in rules}
    for rule in rules:
        assert got[rule["rule_id"]] == (_expected(tables_dir, rule), totals[rule["table_name"]]), rule


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_alerts_follow_reports(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    rules = {r.rule_id: r for r in spark.read.parquet(f"{tables_dir}/quality_rules.parquet").collect()}
    report = {r.rule_id: r for r in jobs.report(spark, tables_dir).collect()}
    alerts = {r.rule_id for r in jobs.alert_thresholds(spark, tables_dir).collect()}
    want = {i for i, r in report.items() if r.total > 0 and r.failed / r.total > rules[i].max_fail_rate}
    assert alerts == want
