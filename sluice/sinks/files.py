"""File sinks: CSV, Parquet, JSON lines, ORC or any format Spark knows.

Writes run in parallel, one part file per task. ``single_file`` compacts the
output to one part file through a final one-partition shuffle, so the work
upstream of the write keeps its parallelism (``coalesce(1)`` would pull the
whole plan into one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sluice.functions.columns import col, encode_nested_as_json

# Options that write CSV which reads back exactly with the lossless reader:
# RFC-4180 quoting with doubled quotes, white space kept, nulls as empty
# unquoted fields, empty strings as "", and timestamps with microseconds.
LOSSLESS_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

JSON_WRITE = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

#: Most rows of a CSV file. One that may hold quoted line breaks is read whole by one task.
CSV_ROWS_PER_FILE = 500_000

# Formats that hold only flat columns; nested values are written as JSON text.
FLAT_FORMATS = ("csv", "text")


def path_exists(spark, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def known_format(spark, file_type: str) -> bool:
    """True when Spark can resolve ``file_type`` to a data source."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            file_type, spark._jsparkSession.sessionState().conf()
        )
        return True
    except Exception:
        return False


def prepared(df: DataFrame, file_type: str, options: dict | None = None) -> tuple[DataFrame, str, dict]:
    """What a batch or streaming writer needs: the frame, Spark's format name and the options."""
    fmt = file_type.lower()
    if fmt == "jsonl":
        fmt = "json"
    if fmt in FLAT_FORMATS:
        df = encode_nested_as_json(df)
    opts = dict({"csv": LOSSLESS_CSV_WRITE, "json": JSON_WRITE}.get(fmt, {}))
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return df, fmt, opts


def write_files(
    df: DataFrame,
    path: str,
    file_type: str,
    *,
    mode: str = "errorifexists",
    options: dict | None = None,
    partition_by: list[str] | None = None,
    single_file: bool = False,
) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    The count comes from an observed metric collected during the write, so
    the data is not scanned a second time. Rows of a partitioned target are
    brought together by partition first, large ones over several tasks, so
    that a folder does not get a file from every task.
    """
    if partition_by and not single_file:
        df = df.hint("rebalance", *(col(c) for c in partition_by))
    return int(write_observed(df, path, file_type, {}, mode=mode, options=options,
                              partition_by=partition_by, single_file=single_file)["rows"])


def write_observed(
    df: DataFrame,
    path: str,
    file_type: str,
    metrics: dict,
    *,
    mode: str = "errorifexists",
    options: dict | None = None,
    partition_by: list[str] | None = None,
    single_file: bool = False,
) -> dict:
    """Write ``df`` and return aggregate ``metrics`` computed during the write.

    ``metrics`` maps names to aggregate columns (such as ``F.count_if(...)``);
    the result also holds ``rows``. The aggregates are evaluated by the write
    tasks themselves, so no second pass over the data is needed.
    """
    df, fmt, opts = prepared(df, file_type, options)
    if single_file:
        df = df.repartition(1)
    elif fmt == "csv":
        opts = {"maxRecordsPerFile": str(CSV_ROWS_PER_FILE), **opts}
    observation = Observation("written")
    aggs = [F.count(F.lit(1)).alias("rows")] + [c.alias(name) for name, c in metrics.items()]
    df = df.observe(observation, *aggs)
    writer = df.write.format(fmt).mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return dict(observation.get)
