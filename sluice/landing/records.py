"""Record-level reads of landing files, with file and record numbers.

Landing files are read with Spark's own readers; these helpers add where each
record came from (``file_path``) and its position among the data records of
its file (``record_no``, from 1), which quarantine reports and monitoring need.

Each split of a file is read front to back by one task, so the order of rows
inside a task is file order. A ``monotonically_increasing_id`` taken right
after the scan is therefore increasing within a split, and the record number
is its distance from the smallest id of the split plus the rows of the
earlier splits of the file. Those are per-split aggregates (one row per
split, combined map-side), joined back on file and split: no window puts a
whole file into one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from sluice.functions.columns import col
from sluice.functions.storage import stored
from sluice.sources.files import CORRUPT_COLUMN, read_csv, read_csv_header, read_json

FILE_PATH = "file_path"
RECORD_NO = "record_no"


def number_records(df: DataFrame, path=None, block=None) -> DataFrame:
    """Add ``file_path`` and ``record_no``; call it directly on a file scan.

    ``path`` and ``block`` name each row's file and the start offset of the
    split it was read from (by default the scan's ``_metadata.file_path`` and
    ``_metadata.file_block_start``). A splittable file (JSON lines, CSV
    without multi-line records) may be read as several splits by several
    tasks; records are numbered inside each split from the scan order, and
    each split is offset by the rows of the splits before it in the same
    file. The table of splits, one row each, is written to the shared folder,
    so Spark knows its size when it picks the join.
    """
    row_id = "__row_id"
    path = F.col("_metadata.file_path") if path is None else path
    block = F.col("_metadata.file_block_start") if block is None else block
    df = (
        df.withColumn(FILE_PATH, path)
        .withColumn("__block", block)
        .withColumn(row_id, F.monotonically_increasing_id())
    )
    earlier = Window.partitionBy(FILE_PATH).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        df.groupBy(FILE_PATH, "__block")
        .agg(F.min(row_id).alias("__first_id"), F.count(F.lit(1)).alias("__rows"))
        .withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
        .drop("__rows")
    )
    splits = stored(splits, "splits")
    number = F.col(row_id) - F.col("__first_id") + F.col("__before") + 1
    return (
        df.join(splits, [FILE_PATH, "__block"])
        .withColumn(RECORD_NO, number.cast("int"))
        .drop(row_id, "__first_id", "__before", "__block")
    )


# A landing area is a tree of files: every file under the path is read and
# folder names add no columns.
TREE = {"recursiveFileLookup": "true"}


def text_schema(names) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def _keep_parse_whole(df: DataFrame, first: str) -> DataFrame:
    """Make the corrupt-record column depend on a data column.

    Spark refuses a raw CSV or JSON scan whose only data column is the
    corrupt-record column. The condition below is always true but references
    the first field, so such projections stay valid; with the corrupt column
    required Spark also parses every field, so field counts are checked.
    """
    keep = F.coalesce(F.length(col(first)), F.lit(0)) >= 0
    return df.withColumn(CORRUPT_COLUMN, F.when(keep, F.col(CORRUPT_COLUMN)))


def field_count(raw) -> "F.Column":
    """Fields in a raw CSV record: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(raw, r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def empty_fields_as_text(df: DataFrame, names) -> DataFrame:
    """Give fields that are present but empty the empty text instead of null.

    Spark's reader reports an empty field as null. For reports on the field
    text as written, an empty field is the empty string, and only the fields a
    short record lacks stay null; those are found from the record's raw text.
    """
    raw = F.col(CORRUPT_COLUMN)
    n = field_count(raw)
    fixed = []
    for i, name in enumerate(names):
        c = col(name)
        present = raw.isNull() | (F.lit(i) < n)
        fixed.append(F.when(c.isNull() & present, F.lit("")).otherwise(c).alias(name))
    rest = [col(c) for c in df.columns if c not in set(names)]
    return df.select(*fixed, *rest)


def read_text_records(spark: SparkSession, path, *, numbered: bool = False) -> DataFrame:
    """Every record as the field text written, by header column.

    An empty field is the empty string; a field the record lacks is null.
    """
    names = read_csv_header(spark, path, TREE)
    recs = read_csv_records(spark, path, text_schema(names), keep_corrupt=True, numbered=numbered)
    return empty_fields_as_text(recs, names).drop(CORRUPT_COLUMN)


def read_csv_records(
    spark: SparkSession, path, schema=None, *, keep_corrupt: bool = True, numbered: bool = True
) -> DataFrame:
    """Every data record of the CSV files under ``path``.

    Without a schema every header column is read as text, exactly as written
    (no trimming; an empty unquoted field is null, an empty quoted one is the
    empty string). With ``keep_corrupt`` the column ``_corrupt_record`` holds
    the raw record text when its field count differs from the schema or a
    field fails its declared type. With ``numbered`` the records carry
    ``file_path`` and ``record_no``; that costs a second, conversion-free pass
    over the files (for the per-file first ids), so callers that need no
    record numbers get ``file_path`` only.
    """
    if schema is None:
        schema = text_schema(read_csv_header(spark, path, TREE))
    corrupt = CORRUPT_COLUMN if keep_corrupt else None
    df = read_csv(spark, path, schema, corrupt_column=corrupt, options=TREE)
    if keep_corrupt:
        df = _keep_parse_whole(df, df.columns[0])
    if not numbered:
        return df.withColumn(FILE_PATH, F.col("_metadata.file_path"))
    return number_records(df)


def read_json_records(spark: SparkSession, path, schema=None, *, numbered: bool = True) -> DataFrame:
    """Every non-empty line of the JSON-lines files under ``path``.

    A line that does not parse gives a row with null fields and its raw text
    in ``_corrupt_record``. ``numbered`` as in ``read_csv_records``.
    """
    df = read_json(spark, path, schema, corrupt_column=CORRUPT_COLUMN, options=TREE)
    if schema is not None:
        flat = (f.name for f in df.schema.fields if isinstance(f.dataType, AtomicType))
        df = _keep_parse_whole(df, next(flat))
    if not numbered:
        return df.withColumn(FILE_PATH, F.col("_metadata.file_path"))
    return number_records(df)


def csv_record_counts(spark: SparkSession, path) -> DataFrame:
    """Per file: data records and bad records (field count unlike the header).

    Every column is read as text, so the only fault left is the field count.
    All columns are kept in the projection so that the parser sees the whole
    record (with column pruning a short record could look complete).
    """
    names = read_csv_header(spark, path, TREE)
    df = read_csv(spark, path, text_schema(names), corrupt_column=CORRUPT_COLUMN, options=TREE)
    df = _keep_parse_whole(df, names[0])
    return (
        df.select(
            F.col("_metadata.file_path").alias(FILE_PATH),
            F.col(CORRUPT_COLUMN).isNotNull().alias("bad"),
        )
        .groupBy(FILE_PATH)
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("bad").alias("bad"))
    )


def json_line_counts(spark: SparkSession, path) -> DataFrame:
    """Per file: non-empty lines and lines that are not one JSON object.

    Lines are read as text, so each line counts once even when it holds a
    JSON array (which the JSON reader would expand into several rows).
    """
    lines = spark.read.options(**TREE).text(path)
    return (
        lines.where(F.trim("value") != "")
        .select(
            F.col("_metadata.file_path").alias(FILE_PATH),
            F.json_object_keys("value").isNull().alias("bad"),
        )
        .groupBy(FILE_PATH)
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("bad").alias("bad"))
    )
