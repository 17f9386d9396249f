"""File sources: CSV, Parquet, JSON and any other Spark file format.

Two CSV option sets are offered:

* ``COMPAT_CSV_READ`` mirrors the original tool: a header line and inferred
  types. It is convenient, but inference costs an extra pass over the data and
  Spark's defaults mangle quoted line breaks and doubled quotes.
* ``LOSSLESS_CSV_READ`` reads RFC-4180 style files exactly: quoted fields may
  hold commas, line breaks and doubled quotes, surrounding white space is kept,
  an empty unquoted field is null while an empty quoted field is the empty
  string, and timestamps keep their microseconds. A leading byte-order mark and
  ``\\r\\n`` line ends are handled by the multi-line reader.

Multi-line CSV files cannot be split, so one file is read by one task; write
many moderate files rather than one huge one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The text that stands for null when reading lossless CSV. An unquoted empty
# field is reported by the parser as this marker and so becomes null, while a
# quoted empty field stays the empty string. NUL never occurs in text data.
NULL_MARKER = "\u0000"

COMPAT_CSV_READ = {"header": "true", "inferSchema": "true"}

LOSSLESS_CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CORRUPT_COLUMN = "_corrupt_record"


def _as_schema(schema):
    """Accept a StructType, a DDL string or None."""
    if schema is None or isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def read_csv(
    spark: SparkSession,
    path,
    schema=None,
    *,
    lossless: bool = True,
    corrupt_column: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` the types are declared and no inference pass runs; without
    it, the lossless set reads every column as a string named from the header
    and the compatible set infers types. ``corrupt_column`` appends a string
    column holding the raw text of each record whose field count or field
    types do not fit the schema.
    """
    opts = dict(LOSSLESS_CSV_READ if lossless else COMPAT_CSV_READ)
    opts.update({k: str(v) for k, v in (options or {}).items()})
    schema = _as_schema(schema)
    reader = spark.read.format("csv").options(**opts)
    if schema is not None:
        if corrupt_column:
            schema = StructType(list(schema.fields)).add(corrupt_column, "string")
            reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
        reader = reader.schema(schema)
    return reader.load(path)


def read_csv_header(spark: SparkSession, path, options: dict | None = None) -> list[str]:
    """Column names from the header line, without reading the data."""
    opts = dict(LOSSLESS_CSV_READ)
    opts.update(options or {})
    opts["inferSchema"] = "false"
    opts.pop("mode", None)
    return spark.read.format("csv").options(**opts).load(path).columns


def read_parquet(spark: SparkSession, path, schema=None, options: dict | None = None) -> DataFrame:
    """Read Parquet with its stored schema, or a declared one."""
    reader = spark.read.format("parquet").options(**(options or {}))
    schema = _as_schema(schema)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_json(
    spark: SparkSession,
    path,
    schema=None,
    *,
    multi_line: bool = False,
    corrupt_column: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read JSON lines (default) or files holding one JSON document each.

    Without a schema Spark infers one by merging the keys of all records: a key
    a record lacks is null, and a field seen both as number and as text becomes
    text. ``corrupt_column`` keeps the raw text of lines that do not parse.
    """
    opts = {"multiLine": str(multi_line).lower(), "mode": "PERMISSIVE"}
    if corrupt_column:
        opts["columnNameOfCorruptRecord"] = corrupt_column
    opts.update({k: str(v) for k, v in (options or {}).items()})
    reader = spark.read.format("json").options(**opts)
    schema = _as_schema(schema)
    if schema is not None:
        if corrupt_column and corrupt_column not in schema.fieldNames():
            schema = StructType(list(schema.fields)).add(corrupt_column, "string")
        reader = reader.schema(schema)
    return reader.load(path)


def read_files(
    spark: SparkSession,
    path,
    file_type: str,
    schema=None,
    options: dict | None = None,
    lossless_csv: bool = True,
) -> DataFrame:
    """Read any Spark file format by name (csv, parquet, json, orc, text, ...)."""
    fmt = file_type.lower()
    if fmt == "csv":
        return read_csv(spark, path, schema, lossless=lossless_csv, options=options)
    if fmt == "parquet":
        return read_parquet(spark, path, schema, options)
    if fmt in ("json", "jsonl"):
        return read_json(spark, path, schema, options=options)
    reader = spark.read.format(fmt).options(**(options or {}))
    schema = _as_schema(schema)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
