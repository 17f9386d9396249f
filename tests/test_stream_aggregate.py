import datetime as dt
from collections import defaultdict
from decimal import Decimal

from sluice.streaming import aggregate, ingest

TRIPS = "pu_zone int, pickup_at timestamp_ntz, total double"
AT = dt.datetime(2026, 11, 3, 8, 15)


def test_groups_follow_late_and_future_rows_over_restarts(spark, tmp):
    zones = spark.createDataFrame([(1, "North"), (2, "South")], "zone_id int, borough string")
    waves = [
        [(1, AT, 10.0), (1, AT, 10.0), (2, AT, 5.25), (9, AT, 1.0), (1, AT + dt.timedelta(days=4000), 3.0)],
        [(1, AT - dt.timedelta(days=400), 7.5), (1, AT, -10.0), (None, AT, 2.0), (2, AT + dt.timedelta(minutes=50), None)],
    ]
    run = lambda: aggregate.track_groups(
        aggregate.revenue_by_borough_and_hour(ingest.read_stream(spark, f"{tmp}/in", "parquet", spark.createDataFrame([], TRIPS).schema), zones),
        f"{tmp}/out",
        f"{tmp}/ckpt",
    )
    for wave in waves:
        spark.createDataFrame(wave, TRIPS).write.mode("append").parquet(f"{tmp}/in")
        assert run().input_rows == len(wave)
    assert run().input_rows == 0

    expected = defaultdict(lambda: [0, None])
    for zone, at, total in sum(waves, []):
        group = expected[{1: "North", 2: "South"}.get(zone), at.replace(minute=0)]
        group[0] += 1
        if total is not None:
            group[1] = (group[1] or 0) + Decimal(str(total))
    schema = aggregate.revenue_by_borough_and_hour(spark.createDataFrame([], TRIPS), zones).schema
    found = aggregate.current_groups(spark, f"{tmp}/out", schema, ["borough", "hour"]).collect()
    assert {(r.borough, r.hour): [r.trips, r.revenue] for r in found} == dict(expected)
    assert len(found) == len(expected)


def test_written_rows_are_counted_over_any_number_of_batches(spark, tmp):
    spark.range(230).repartition(115).write.parquet(f"{tmp}/in")
    stream = ingest.read_stream(spark, f"{tmp}/in", "parquet", "id bigint", max_files_per_trigger=1)
    run = ingest.stream_files(stream, f"{tmp}/out", f"{tmp}/ckpt")
    assert run.batches > 100
    assert run.rows_written == run.input_rows == spark.read.parquet(f"{tmp}/out").count() == 230


OBSERVATIONS = "obs_id bigint, item_code string, observed_at timestamp_ntz, price_cents bigint, currency string"


def test_prices_follow_late_and_repeated_observations(spark, tmp):
    day = lambda month, d=1: dt.datetime(2026, month, d)
    waves = [
        [(1, "a", day(3), 100, "EUR"), (2, "a", day(5), 104, None), (3, "a", day(5), 104, None), (4, "b", day(5), 0, "EUR")],
        # Sent again, late, and an earlier month that comes between two others.
        [(5, "a", day(5), 104, None), (6, "a", day(3, 9), 300, "EUR"), (7, "a", day(4), 90, "EUR"), (8, "b", day(1), 50, "EUR")],
    ]
    schema = spark.createDataFrame([], OBSERVATIONS).schema
    moves = []
    for wave in [*waves, []]:
        if wave:
            spark.createDataFrame(wave, OBSERVATIONS).coalesce(1).write.mode("append").parquet(f"{tmp}/in")
        stream = ingest.read_stream(spark, f"{tmp}/in", "parquet", schema)
        assert aggregate.track_prices(stream, f"{tmp}/out", f"{tmp}/alerts", f"{tmp}/ckpt").input_rows == len(wave)
        alerts = spark.read.schema("item_code string, month date, batch_id bigint").json(f"{tmp}/alerts")
        moves.append(sorted((r.batch_id, r.item_code, r.month.month) for r in alerts.collect()))
    months = aggregate.prices_by_month(spark.createDataFrame([], OBSERVATIONS)).schema
    found = aggregate.with_previous_price(aggregate.current_groups(spark, f"{tmp}/out", months, ["item_code", "month"])).collect()
    assert sorted((r.item_code, r.month.month, r.observations, r.avg_price, r.previous_avg) for r in found if r.item_code == "a") == [
        ("a", 3, 2, 200.0, None), ("a", 4, 1, 90.0, 200.0), ("a", 5, 1, 104.0, 90.0),
    ]
    assert [(r.month.month, r.previous_avg) for r in found if r.item_code == "b"] == [(1, None)]
    # 100 to 104 is no move; afterwards April falls from March, and May rises from April.
    assert moves == [[], [(1, "a", 4), (1, "a", 5)], [(1, "a", 4), (1, "a", 5)]]
