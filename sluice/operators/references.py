"""Which columns refer to which keys, found from the values alone.

All columns are compared at once: each distinct value is sent to one place with
the columns that hold it, and every pair of them is counted there. A value costs
one row for each column that holds it, however often it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from sluice.functions.columns import col
from sluice.functions.storage import stored

_WHITE = " \t\n\r\x0b\x0c"


def _held_values(name: str, rows: DataFrame) -> DataFrame:
    """The trimmed text of all integer and text columns: ``column``, ``value`` and its number ``n``."""
    fields = [f.name for f in rows.schema.fields if isinstance(f.dataType, (IntegralType, StringType))]
    text = lambda c: F.nullif(F.trim(col(c).cast("string"), F.lit(_WHITE)), F.lit(""))
    held = F.array(*(F.struct(F.struct(F.lit(name).alias("table"), F.lit(c).alias("name")).alias("column"), text(c).alias("value")) for c in fields))
    return rows.select(F.inline(held)).filter("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def discover_references(
    tables: dict[str, DataFrame], unique: float = 0.8, contained: float = 0.9, used: float = 0.25
) -> DataFrame:
    """Columns whose values nearly all occur in a key column.

    A column is a key if its distinct values make up at least ``unique`` of its
    values. A pair is reported if at least ``contained`` of the child's values
    occur in the key, and at least ``used`` of the key's values in the child.
    Null and blank values do not count.
    """
    held = stored(reduce(DataFrame.unionByName, (_held_values(*t) for t in tables.items())), "held-values")
    # One row for each column.
    sizes = held.groupBy("column").agg(F.sum("n").alias("values"), F.count(F.lit(1)).alias("distinct"))
    holders = held.groupBy("value").agg(F.collect_list(F.struct("column", "n")).alias("holders")).filter(F.size("holders") > 1)
    pairs = holders.select(F.explode("holders").alias("child"), "holders").select("child", F.explode("holders").alias("parent"))
    shared = (
        pairs.filter("child.column <> parent.column")
        .groupBy(F.col("child.column").alias("child"), F.col("parent.column").alias("parent"))
        .agg(F.sum("child.n").alias("found"), F.count(F.lit(1)).alias("used_keys"))
    )
    child = sizes.select(F.col("column").alias("child"), F.col("values").alias("child_values"))
    parent = sizes.filter(F.col("distinct") >= unique * F.col("values")).select(F.col("column").alias("parent"), F.col("distinct").alias("parent_keys"))
    return (
        shared.join(child, "child")
        .join(parent, "parent")
        .filter((F.col("found") >= contained * F.col("child_values")) & (F.col("used_keys") >= used * F.col("parent_keys")))
        .select(
            F.col("child.table").alias("child_table"), F.col("child.name").alias("child_column"),
            F.col("parent.table").alias("parent_table"), F.col("parent.name").alias("parent_column"),
            "child_values", (F.col("child_values") - F.col("found")).alias("orphans"), "parent_keys", "used_keys",
        )
    )
