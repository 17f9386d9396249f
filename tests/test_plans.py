"""Physical plans have the shape that keeps the jobs scalable."""

import re

from sluice.jobs import quality as quality_jobs
from sluice.jobs import trips
from sluice.jobs.catalog import table


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_equality_filter_reaches_the_scan(spark, sf01, capsys):
    plan = _plan(trips.filter_rows_equal(spark, sf01), capsys)
    assert re.search(r"PushedFilters: \[IsNotNull\(store_fwd\), EqualTo\(store_fwd,Y\)\]", plan)


def test_projection_prunes_the_scan(spark, sf01, capsys):
    plan = _plan(trips.select_columns(spark, sf01), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) == {"pu_zone:int", "total:double", "pickup_at:timestamp_ntz"} for s in schemas)


def test_ranking_is_partial_aggregate_and_top_k(spark, sf01, capsys):
    plan = _plan(trips.top_pickup_zones_year(spark, sf01), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(pickup_at), GreaterThanOrEqual(pickup_at" in plan


def test_dedupe_combines_before_the_shuffle(spark, sf01, capsys):
    plan = _plan(trips.dedupe_trips(spark, sf01), capsys)
    first_agg = plan.index("HashAggregate")
    exchange = plan.index("Exchange")
    assert first_agg < exchange  # the final aggregate sits above the exchange ...
    assert plan.count("HashAggregate") >= 2  # ... and a partial one below it


def test_profile_is_one_scan(spark, sf01, capsys):
    trips.profile_columns_approx(spark, sf01).explain("simple")
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_value_rules_count_distinct_values_first(spark, sf01, capsys):
    plan = _plan(quality_jobs.consistency_report(spark, sf01), capsys)
    assert "partial_count" in plan
    # every scan of a checked table reads a single column
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert schema.count(":") <= 2, schema


def test_record_numbers_do_not_shuffle_records(spark, tmp, capsys):
    import os

    from sluice.landing.records import read_csv_records

    os.makedirs(f"{tmp}/land")
    for i in range(3):
        with open(f"{tmp}/land/f{i}.csv", "w", encoding="utf-8") as fh:
            fh.write("a,b\n" + "".join(f"{j},x{j}\n" for j in range(100)))
    read_csv_records(spark, f"{tmp}/land").explain("simple")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    probe_side = plan.split("BroadcastHashJoin", 1)[1].split("BroadcastExchange", 1)[0]
    assert "Exchange" not in probe_side  # the records are read and joined in place
