"""Incremental loads of newly arriving files with Structured Streaming.

A stream reads a landing folder with a declared schema (streams never infer)
and writes to its target with a checkpoint. Each file is taken once: the
checkpoint records which files each micro-batch read, so a stopped job
resumes where it stopped and a run with nothing new adds nothing.

* ``stream_files`` writes through Spark's file sink, which commits each batch
  atomically in its own metadata log: exactly once into files.
* ``stream_with_quarantine`` splits every batch into parsed rows and rejected
  records inside ``foreachBatch``. Each batch writes to folders named after
  its batch id, replaced on a retry, so a batch replayed after a failure
  overwrites its own earlier attempt: exactly once as well.
* ``stream_to_jdbc`` appends each batch to a table: at least once, since a
  batch cut short by a failure is replayed whole.

``run_available`` drains everything available now and returns, which is how
a scheduled incremental job runs; the same queries also run continuously
with a processing-time trigger.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Event
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener
from pyspark.sql.types import StructType

from sluice.functions.columns import encode_nested_as_json
from sluice.landing.records import FILE_PATH, RECORD_NO, number_records
from sluice.sinks.files import prepared, write_files
from sluice.sources.files import CORRUPT_COLUMN, LOSSLESS_CSV_READ, _as_schema
from sluice.sources.jdbc import write_jdbc

BATCH_COLUMN = "batch_id"

# Name of the observed metric that counts the rows each batch writes.
WRITTEN = "rows_written"

# Files per micro-batch unless the caller says otherwise.
DEFAULT_FILES_PER_TRIGGER = 1000

# How long to wait for the last progress reports of a stream that has ended.
REPORT_SECONDS = 300


@dataclass(frozen=True)
class StreamRun:
    batches: int
    input_rows: int
    rows_written: int | None = None


def read_stream(
    spark: SparkSession,
    path: str,
    file_type: str,
    schema,
    *,
    options: dict | None = None,
    corrupt_column: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """A streaming DataFrame over the files arriving under ``path``.

    At most ``max_files_per_trigger`` files (oldest first) make one
    micro-batch, so a backlog is taken in bounded batches; ``None`` takes
    everything available at once.
    """
    fmt = file_type.lower()
    fmt = "json" if fmt == "jsonl" else fmt
    schema = _as_schema(schema)
    opts = dict(LOSSLESS_CSV_READ) if fmt == "csv" else {}
    if corrupt_column:
        opts["columnNameOfCorruptRecord"] = corrupt_column
        opts["mode"] = "PERMISSIVE"
        schema = StructType(list(schema.fields)).add(corrupt_column, "string")
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return spark.readStream.format(fmt).schema(schema).options(**opts).load(path)


class _Progress(StreamingQueryListener):
    """Adds up what each batch of a stream read and wrote. Spark itself keeps the last 100 reports only."""

    def __init__(self) -> None:
        self.runs: dict[str, list] = {}
        self.ended: dict[str, Event] = {}

    def of(self, run_id) -> tuple[list, Event]:
        return self.runs.setdefault(str(run_id), []), self.ended.setdefault(str(run_id), Event())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        seen = event.progress.observedMetrics.get(WRITTEN)
        self.of(event.progress.runId)[0].append((event.progress.numInputRows, None if seen is None else int(seen["rows"])))

    def onQueryTerminated(self, event) -> None:
        self.of(event.runId)[1].set()


def run_available(writer) -> StreamRun:
    """Start a stream writer with an available-now trigger and wait for it."""
    progress, streams = _Progress(), SparkSession.getActiveSession().streams
    streams.addListener(progress)
    try:
        query = writer.trigger(availableNow=True).start()
        batches, ended = progress.of(query.runId)
        query.awaitTermination()
        # Reports arrive in order, the end of the stream last.
        if not ended.wait(REPORT_SECONDS):
            raise TimeoutError(f"no report of the end of stream {query.runId}")
    finally:
        streams.removeListener(progress)
    written = [rows for _, rows in batches if rows is not None]
    return StreamRun(sum(read > 0 for read, _ in batches), sum(read for read, _ in batches), sum(written) if written else None)


def stream_files(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    *,
    target_type: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamRun:
    """Append the stream to a file target, exactly once.

    Files look as the batch writer's: CSV has a header and reads back without
    loss, and formats without nested columns hold them as JSON text.
    """
    df, fmt, opts = prepared(transform(stream) if transform else stream, target_type, options)
    df = df.observe(WRITTEN, F.count(F.lit(1)).alias("rows"))
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .options(**opts)
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def stream_with_quarantine(
    stream: DataFrame,
    target: str | Callable[[DataFrame], None],
    quarantine: str,
    checkpoint: str,
    *,
    good: Callable[[DataFrame], DataFrame] | None = None,
    target_type: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict | None = None,
    keep_lineage: bool = True,
) -> StreamRun:
    """Load parsed rows to ``target`` and rejected records, raw, to ``quarantine``.

    The stream must carry a corrupt-record column. ``good`` maps the parsed
    rows to the target layout. ``target`` is a folder, where each batch has its
    own ``batch_id`` folder and is exactly once, or a function that appends a
    batch elsewhere, at least once. With ``keep_lineage`` both outputs also
    hold the source ``file_path`` and the ``record_no`` of each record. Each
    micro-batch (bounded by the stream's files per trigger) is parsed once and
    held, memory and disk, while its two outputs are written. The result's
    ``rows_written`` counts good rows.
    """
    source = stream.withColumn(FILE_PATH, F.col("_metadata.file_path")).withColumn(
        "__split", F.col("_metadata.file_block_start")
    )
    written: dict[int, int] = {}

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if keep_lineage:
                rows = number_records(held, F.col(FILE_PATH), F.col("__split")).drop("__split")
            else:
                rows = held.drop("__split", FILE_PATH)
            ok = rows.where(F.col(CORRUPT_COLUMN).isNull())
            ok = good(ok) if good else ok.drop(CORRUPT_COLUMN)
            lineage = [FILE_PATH, RECORD_NO] if keep_lineage else []
            bad = rows.where(F.col(CORRUPT_COLUMN).isNotNull()).select(*lineage, F.col(CORRUPT_COLUMN).alias("raw"))
            if callable(target):
                count = Observation(WRITTEN)
                target(ok.observe(count, F.count(F.lit(1)).alias("rows")))
                written[batch_id] = int(count.get["rows"])
            else:
                written[batch_id] = write_files(
                    ok,
                    _batch_path(target, batch_id),
                    target_type,
                    mode="overwrite",
                    options=options,
                    partition_by=partition_by,
                )
            write_files(bad, _batch_path(quarantine, batch_id), "json", mode="overwrite")
        finally:
            held.unpersist()

    writer = source.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    run = run_available(writer)
    return StreamRun(run.batches, run.input_rows, sum(written.values()))


def append_to_jdbc(endpoint: dict) -> Callable[[DataFrame], None]:
    """A function that appends a batch to a relational table, nested columns as JSON text."""
    return lambda rows: write_jdbc(encode_nested_as_json(rows), endpoint, "append")


def stream_to_jdbc(stream: DataFrame, endpoint: dict, checkpoint: str) -> StreamRun:
    """Append every batch to a relational table (at least once)."""
    append, written = append_to_jdbc(endpoint), {}

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        count = Observation(WRITTEN)
        append(batch.observe(count, F.count(F.lit(1)).alias("rows")))
        written[batch_id] = int(count.get["rows"])

    run = run_available(stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint))
    return StreamRun(run.batches, run.input_rows, sum(written.values()))
