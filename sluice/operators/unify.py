"""Conform inputs of different formats to one schema and stack them.

Each input is mapped to the target columns with plain expressions
(``try_cast`` where text must become a typed value), then the inputs are
stacked by name. A union is a narrow operation: the partitions of every input
are simply concatenated, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.columns import col


def conform(df: DataFrame, schema, mapping: dict[str, Column], **constants) -> DataFrame:
    """Select ``schema``'s columns from ``df``: by ``mapping``, else by name.

    A column neither mapped nor present is null. Values are cast to the
    schema's types with ``try_cast``, so unparseable text becomes null.
    ``constants`` add literal columns (for example the name of the feed).
    """
    if not isinstance(schema, StructType):
        schema = StructType.fromDDL(schema)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        if f.name in constants:
            expr = F.lit(constants[f.name])
        elif f.name in mapping:
            expr = mapping[f.name]
        elif f.name.lower() in present:
            expr = col(present[f.name.lower()])
        else:
            expr = F.lit(None)
        cols.append(expr.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union by name; columns one input lacks are null there."""
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
