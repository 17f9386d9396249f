"""Shifts in the values of a delivery against those of the deliveries before it.

Each delivery keeps a quantile sketch for each of its fields, a few kilobytes
whatever its size. Sketches merge, so what came before is a running union of
small rows, and no delivery is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch. Shares read from it are off by about 0.003.
SKETCH_SIZE = 1200
#: Quantiles by which two distributions are compared.
STEPS = 160


def delivery_drift(values: DataFrame) -> DataFrame:
    """One row for each delivery and field that has earlier values to compare with.

    ``values`` holds ``family``, ``column_name``, ``file_id``, ``arrived_at`` and
    ``value`` (double, null is left out). ``drift`` is the greatest difference
    between the shares of values up to any point, in the delivery and in all
    earlier ones of its family (by arrival, then ``file_id``). It raises an
    ``alert`` beyond what chance explains for their numbers ``n`` and ``n_before``.
    """
    sketches = values.filter("value is not null and not isnan(value)").groupBy("family", "column_name", "arrived_at", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.call_function("kll_sketch_agg_double", F.col("value"), F.lit(SKETCH_SIZE)).alias("own")
    )
    earlier = Window.partitionBy("family", "column_name").orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    compared = sketches.withColumns(
        {"n_before": F.sum("n").over(earlier), "before": F.call_function("kll_merge_agg_double", F.col("own")).over(earlier)}
    ).filter("n_before > 0")
    quantiles = lambda sketch: F.call_function("kll_sketch_get_quantile_double", F.col(sketch), F.array(*(F.lit(i / STEPS) for i in range(1, STEPS + 1))))
    # The share of values up to a point is the number of quantiles up to it.
    up_to = lambda name, point: F.size(F.filter(name, lambda q: q <= point))
    points = F.array_distinct(F.concat("own_quantiles", "quantiles_before"))
    apart = F.array_max(F.transform(points, lambda x: F.abs(up_to("own_quantiles", x) - up_to("quantiles_before", x)))) / STEPS
    chance = 2 * F.sqrt(1 / F.col("n") + 1 / F.col("n_before"))
    return (
        compared.withColumns({"own_quantiles": quantiles("own"), "quantiles_before": quantiles("before")})
        .withColumn("drift", apart)
        .select("file_id", "family", "column_name", "n", "n_before", F.get("own_quantiles", F.lit(STEPS // 2 - 1)).alias("median"), "drift", (F.col("drift") > chance).alias("alert"))
    )
