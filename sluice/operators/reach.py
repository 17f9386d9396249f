"""What can be reached by following links: everybody below a manager, everything fed by a file.

Links are rows ``(source, target)``. Each step is one join, whose result is
written before the next, so a lost executor costs one step. Loops end by
themselves, since only what was not reached before is followed further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.storage import stored


def reach_from(links: DataFrame, start: DataFrame) -> DataFrame:
    """Every ``target`` behind the rows of ``start`` (column ``target``), with the fewest ``steps`` to it.

    The start itself is left out, also where links lead back to it.
    """
    links = stored(links.filter("source is not null and target is not null").distinct(), "links")
    found = newest = stored(start.select("target", F.lit(0).alias("steps")).distinct(), "reached")
    steps = 0
    while not newest.isEmpty():
        steps += 1
        ahead = links.join(newest.select(F.col("target").alias("source")), "source", "left_semi").select("target").distinct()
        newest = stored(ahead.join(found, "target", "left_anti").withColumn("steps", F.lit(steps)), "reached")
        found = found.unionByName(newest)
    return found.filter("steps > 0")


def reach_all(links: DataFrame) -> DataFrame:
    """Every pair of a ``source`` and a ``target`` behind it, with the fewest ``steps`` between them.

    Each round doubles the number of steps that are covered, so a line of a
    thousand links takes ten rounds. Nothing counts as its own target.
    """
    links = links.filter("source is not null and target is not null and source <> target").select("source", "target").distinct()
    leap = stored(links, "leaps")
    found = leap.withColumn("steps", F.lit(1))
    span = 1
    while True:
        onward = leap.withColumnRenamed("target", "via")
        farther = onward.join(found.withColumnRenamed("source", "via"), "via").filter("source <> target")
        nearest = farther.groupBy("source", "target").agg((F.min("steps") + span).cast("int").alias("steps"))
        fresh = stored(nearest.join(found, ["source", "target"], "left_anti"), "reached")
        if fresh.isEmpty():
            return found
        found = found.unionByName(fresh)
        leap = stored(onward.join(leap.withColumnRenamed("source", "via"), "via").select("source", "target").distinct(), "leaps")
        span *= 2
