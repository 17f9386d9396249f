from pyspark.sql import functions as F

from sluice.operators.profile import profile_columns


def test_profile_within_five_percent(spark, sf01):
    trips = spark.read.parquet(f"{sf01}/trips.parquet")
    got = {r.column_name: r for r in profile_columns(trips).collect()}
    exact = trips.agg(*[F.count_distinct(c).alias(c) for c in trips.columns]).first().asDict()
    nulls = trips.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in trips.columns]).first().asDict()
    total = trips.count()
    for c in trips.columns:
        assert got[c].rows == total and got[c].nulls == nulls[c]
        assert abs(got[c].distinct - exact[c]) <= 0.05 * exact[c], c
