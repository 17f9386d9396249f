import decimal

from pyspark.sql import functions as F

from sluice.landing.feeds import forecast_next_year, yearly_prices
from sluice.operators.ranking import top_n_by_sum


def test_top_n_ties_nulls_and_refunds(spark):
    # Made-up sales: a refund, a tie broken by the smaller id, a null id and
    # an entity whose amounts are all null.
    rows = [(1, 10.0), (1, -4.0), (2, 6.0), (3, 6.0), (None, 100.0), (4, None), (5, 1.004), (5, 1.004)]
    df = spark.createDataFrame(rows, "id int, amount double")
    got = [(r.id, r.revenue) for r in top_n_by_sum(df, "id", F.col("amount"), 3).collect()]
    assert got == [(1, decimal.Decimal("6.00")), (2, decimal.Decimal("6.00")), (3, decimal.Decimal("6.00"))]
    everything = {r.id: r.revenue for r in top_n_by_sum(df, "id", F.col("amount"), 10).collect()}
    assert 4 not in everything and None not in everything
    assert everything[5] == decimal.Decimal("2.00")


def test_forecast_extends_a_linear_trend(spark):
    # Made-up price history: item A rises by 1 a year, item B is seen once.
    rows = [("A", y, 1, 10.0 + (y - 2021)) for y in range(2021, 2026)] + [("B", 2024, 3, 5.0)]
    yearly = spark.createDataFrame(rows, "item_code string, year int, observations bigint, avg_price double")
    got = {r.item_code: r for r in forecast_next_year(yearly).collect()}
    assert got["A"].forecast_year == 2026 and abs(got["A"].forecast_avg_price - 15.0) < 1e-6
    assert got["B"].forecast_year == 2025 and got["B"].forecast_avg_price == 5.0


def test_yearly_prices_skip_non_positive(spark):
    rows = [("A", "2024-01-01", "1.00"), ("A", "2024-06-01", "3.00"), ("A", "2024-07-01", "0.00"), ("A", "2025-01-01", None)]
    df = spark.createDataFrame(rows, "item_code string, observed_on string, price string").select(
        "item_code", F.col("observed_on").cast("date").alias("observed_on"), F.col("price").cast("decimal(10,2)").alias("price")
    )
    got = {(r.item_code, r.year): (r.observations, r.avg_price) for r in yearly_prices(df).collect()}
    assert got == {("A", 2024): (2, 2.0)}
