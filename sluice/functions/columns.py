"""Column helpers shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

def col(name: str) -> Column:
    """The column called ``name`` exactly: dots, spaces and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


# Unicode-aware "only white space" test, the same notion as Python's str.strip.
_BLANK = r"(?U)^\s*$"


def is_blank(c: Column) -> Column:
    """True for text that is empty after trimming white space."""
    return c.rlike(_BLANK)


def is_missing(c: Column, is_text: bool) -> Column:
    """Null, or for text also blank."""
    return c.isNull() | is_blank(c) if is_text else c.isNull()


def money_text_to_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Parse a price given as a number or as text with an optional leading $.

    Anything else, thousands separators included, gives null.
    """
    t = F.regexp_replace(F.trim(c.cast("string")), r"^\$", "")
    return t.try_cast(f"decimal({precision},{scale})")


def try_cast(c: Column, type_ddl: str) -> Column:
    """Cast that gives null instead of failing (ANSI mode stays on)."""
    return c.try_cast(type_ddl)


def encode_nested_as_json(df: DataFrame) -> DataFrame:
    """Replace struct, array and map columns by their JSON text.

    Keys keep schema order, null fields are left out, no spaces are added, an
    empty list is ``[]`` and a null value stays null. Flat targets such as CSV
    or a relational table can then hold nested documents.
    """
    nested = (StructType, ArrayType, MapType)
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, nested):
            cols.append(F.to_json(col(f.name)).alias(f.name))
        else:
            cols.append(col(f.name))
    return df.select(*cols)
