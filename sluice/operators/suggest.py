"""Quality rules proposed for a table from what nearly all of its rows keep to.

The kinds of rules, and what fails them, are those of ``sluice.operators.quality``.
All columns of a table are looked at together. Integers and texts are counted by
value. Numbers are counted by the whole number below and above them, put in
order over many tasks, and summed up from the ends.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, IntegralType, MapType, NumericType, StringType, StructType, VariantType

from sluice.functions.columns import col, is_blank, is_missing
from sluice.functions.storage import stored

#: Most rows that may fail a suggested rule.
MAX_FAILED = 0.01
#: Least share of rows that hold a value of a set, and the most values of a set.
LISTED_SHARE, LISTED_VALUES = 0.001, 10
#: Most rows beyond each end of a range.
BEYOND = 0.005
WHOLE = "decimal(38,0)"
#: Stands for numbers that have no whole number beside them.
ENDLESS = Decimal(10**37)


def _each(df: DataFrame, names: list[str], value) -> DataFrame:
    """One row for each of these columns in every row: its name and ``value(name)``."""
    return df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in names))))


def _value_rules(df: DataFrame, names: list[str], rows: int) -> DataFrame:
    """``unique`` and ``in_set`` rules of integer and text columns."""
    held = _each(df, names, lambda c: col(c).cast("string")).filter("value is not null")
    counts = held.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    often = F.col("n") * round(1 / LISTED_SHARE) >= rows
    # At most a thousand values of a column are that frequent.
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("filled"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated"),
        F.coalesce(F.sum(F.when(~often, F.col("n"))), F.lit(0)).alias("unlisted"),
        F.array_sort(F.collect_list(F.when(often, F.col("value")))).alias("listed"),
    )
    usable = F.size("listed").between(1, LISTED_VALUES) & ~F.exists("listed", lambda v: is_blank(v) | v.contains(","))
    rule = lambda kind, arg, failed: F.struct(F.lit(kind).alias("rule_kind"), arg.cast("string").alias("rule_arg"), F.col(failed).alias("failed"))
    rules = F.array(
        F.when(F.col("filled") >= 2, rule("unique", F.lit(None), "repeated")),
        F.when(usable, rule("in_set", F.array_join("listed", ","), "unlisted")),
    )
    return found.select("column_name", F.inline(F.array_compact(rules)))


def _whole(df: DataFrame, name: str, up: bool) -> Column:
    """The whole number at or below a value, or with ``up`` the one at or above it."""
    c, kind = col(name), df.schema[name].dataType
    if isinstance(kind, IntegralType):
        return c.cast(WHOLE)
    rounded = (F.ceil(c) if up else F.floor(c)).cast(WHOLE)
    if isinstance(kind, DecimalType):
        return rounded
    # NaN is above all numbers. Large floating-point numbers have no fraction.
    return F.when(c >= 1e37, F.lit(ENDLESS)).when(c <= -1e37, F.lit(-ENDLESS)).when(F.abs(c) < 2.0**52, rounded).otherwise(c.cast(WHOLE))


def _range_rules(df: DataFrame, names: list[str], rows: int) -> DataFrame:
    """``range`` rules: whole numbers with few enough rows beyond them at either end."""
    # Counted from above, numbers are in order with their sign turned.
    ends = lambda c: F.array(_whole(df, c, up=False), -_whole(df, c, up=True))
    points = _each(df.select(*(F.when(col(c).isNotNull(), ends(c)).alias(c) for c in names)), names, col)
    points = points.select("column_name", F.posexplode("value").alias("end", "point")).groupBy("column_name", "end", "point")
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["column_name", "end", "point"]
    placed = points.agg(F.count(F.lit(1)).alias("n")).repartitionByRange(tasks, *order).withColumn("part", F.spark_partition_id())
    placed = stored(placed, "points")
    # The part in which the limit is passed, found from one row for each part, is summed up row by row.
    end = Window.partitionBy("column_name", "end")
    passed = lambda total: total * round(1 / BEYOND) > rows
    parts = placed.groupBy("column_name", "end", "part").agg(F.sum("n").alias("held")).withColumn("up_to", F.sum("held").over(end.orderBy("part")))
    reached = parts.filter(passed(F.col("up_to")) & ~passed(F.col("up_to") - F.col("held"))).withColumn("before", F.col("up_to") - F.col("held"))
    within = placed.join(F.broadcast(reached.drop("held", "up_to")), ["column_name", "end", "part"])
    within = within.withColumn("up_to", F.col("before") + F.sum("n").over(end.orderBy("point"))).filter(passed(F.col("up_to")))
    limit = within.groupBy("column_name", "end").agg(F.min(F.struct("point", (F.col("up_to") - F.col("n")).alias("beyond"))).alias("limit"))
    at = lambda i, field: F.max(F.when(F.col("end") == i, F.col("limit")[field]))
    both = limit.filter(F.abs("limit.point") < F.lit(ENDLESS)).groupBy("column_name").agg(
        at(0, "point").alias("low"), (-at(1, "point")).alias("high"), (at(0, "beyond") + at(1, "beyond")).alias("failed")
    )
    arg = F.concat_ws(",", F.col("low").cast("string"), F.col("high").cast("string"))
    return both.filter("low is not null and high is not null").select("column_name", F.lit("range").alias("rule_kind"), arg.alias("rule_arg"), "failed")


def suggest_rules(df: DataFrame) -> DataFrame:
    """``column_name``, ``rule_kind``, ``rule_arg`` and the number of rows that ``failed``, at most one in a hundred.

    * ``not_null`` for any column that is not nested;
    * ``unique`` for integers and texts with two values or more;
    * ``in_set`` for integers and texts: the one to ten values that at least one
      row in a thousand holds, unless one is blank or has a comma;
    * ``range`` for numbers without either: the closest whole numbers with at
      most one row in two hundred below, and as many above.

    An empty table gets no rules.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields if not isinstance(f.dataType, (StructType, ArrayType, MapType, VariantType))}
    missing = [F.count_if(is_missing(col(c), isinstance(t, StringType))) for c, t in kinds.items()]
    rows, *failed = df.agg(F.count(F.lit(1)), *missing).first()
    schema = "column_name string, rule_kind string, rule_arg string, failed bigint"
    few = lambda n: n * round(1 / MAX_FAILED) <= rows
    filled = [(c, "not_null", None, n) for c, n in zip(kinds, failed) if rows and few(n)]
    found = [df.sparkSession.createDataFrame(filled, schema)]
    valued = [c for c, t in kinds.items() if isinstance(t, (IntegralType, StringType))]
    ruled = set()
    if valued and rows:
        rules = stored(_value_rules(df, valued, rows).filter(few(F.col("failed"))), "value-rules")
        found.append(rules)
        # One row for each column at most.
        ruled = {r.column_name for r in rules.select("column_name").distinct().collect()}
    numbers = [c for c, t in kinds.items() if isinstance(t, NumericType) and c not in ruled]
    if numbers and rows:
        found.append(_range_rules(df, numbers, rows).filter(few(F.col("failed"))))
    return reduce(DataFrame.unionByName, found)
