"""Run one ingestion job: read the source a spec names, reshape, write the target.

The spec is checked completely before any data is read: an unknown source or
target type, a missing key, an unknown target format or an existing file
target (under the default ``errorifexists`` mode) stops the job first.

Source and target are dispatched independently, so every source type works
with every target type, and format conversion is simply a different target
``fileType``. The rows written are counted by an observed metric during the
write, without a second pass.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.operators.steps import apply_steps
from sluice.plans import spec as specs
from sluice.sinks import files as file_sink
from sluice.sources import files as file_source
from sluice.sources import jdbc, mongo

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    source_type: str
    target_type: str
    save_mode: str
    rows_written: int
    target: dict


def _flag(value) -> bool:
    return str(value).strip().lower() in ("true", "1", "yes")


def plan_job(spark: SparkSession | None, spec) -> tuple[dict, dict, str]:
    """Check a spec; return ``(source, target, save_mode)`` or raise SpecError."""
    endpoints = specs.load_spec(spec, spark)
    problems = specs.check_spec(endpoints)
    if problems:
        raise specs.SpecError(problems)
    source = next(e for e in endpoints if specs.role(e) == "source")
    target = next(e for e in endpoints if specs.role(e) == "target")
    mode = specs.save_mode(target)
    if spark is not None and specs.connection_type(target) == "filesystem":
        fmt = str(target["fileType"])
        if not file_sink.known_format(spark, "json" if fmt.lower() == "jsonl" else fmt):
            raise specs.SpecError([("unknown_target_type", fmt)])
        if mode.lower() in ("errorifexists", "error", "default") and file_sink.path_exists(
            spark, target["filePath"]
        ):
            raise FileExistsError(f"target path already exists: {target['filePath']}")
    if specs.connection_type(target) == "awspostgresql" and not (target.get("host") or target.get("url")):
        raise specs.SpecError([("missing_key", "host")])
    return source, target, mode


def read_source(spark: SparkSession, source: dict) -> DataFrame:
    """The source endpoint as a DataFrame (lazy; nothing is read yet)."""
    ct = specs.connection_type(source)
    if ct == "filesystem":
        fmt = str(source["fileType"]).lower()
        options = dict(source.get("options") or {})
        schema = source.get("schema")
        if fmt == "csv":
            # Types are inferred unless declared or switched off.
            infer = schema is None and _flag(source.get("inferSchema", "true"))
            return file_source.read_csv(
                spark, source["filePath"], schema, options={"inferSchema": str(infer).lower(), **options}
            )
        return file_source.read_files(spark, source["filePath"], fmt, schema, options)
    if ct in jdbc.DRIVERS:
        return jdbc.read_jdbc(spark, source)
    if ct == "mongodb":
        return mongo.read_mongo(spark, source, source.get("schema"))
    raise specs.SpecError([("unknown_source_type", source.get("connectionType"))])


def write_target(df: DataFrame, target: dict, mode: str) -> int:
    """Write to the target endpoint; return the rows written."""
    ct = specs.connection_type(target)
    if ct == "filesystem":
        return file_sink.write_files(
            df,
            target["filePath"],
            str(target["fileType"]),
            mode=mode,
            options=target.get("options"),
            partition_by=target.get("partitionBy"),
            single_file=_flag(target.get("singleFile", "false")),
        )
    observation = Observation("rows_written")
    if ct in jdbc.DRIVERS:
        from sluice.functions.columns import encode_nested_as_json

        df = encode_nested_as_json(df).observe(observation, F.count(F.lit(1)).alias("rows"))
        jdbc.write_jdbc(df, target, mode)
    elif ct == "mongodb":
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        mongo.write_mongo(df, target, mode)
    else:
        raise specs.SpecError([("unknown_target_type", target.get("connectionType"))])
    return int(observation.get.get("rows", 0))


def is_stream(source: dict) -> bool:
    return _flag(source.get("stream", "false"))


def run_stream_job(spark: SparkSession, source: dict, target: dict, mode: str, steps=None) -> JobResult:
    """Take every file that arrived since the last run, once, and stop.

    The source needs a declared ``schema`` (streams never infer) and the
    target a ``checkpoint`` folder, which records the files already taken:
    a rerun resumes there, and a run with nothing new writes nothing. File
    targets are exactly once; database targets append per batch (at least
    once). A file target that names a ``quarantine`` folder receives only
    the records that parse; the others go there raw, with their file and
    record number, each batch replacing its own output on a retry; a table
    then gets the good rows alone. Streams append, so a spec with another
    ``mode``, or with ``singleFile``, is rejected.
    """
    from sluice.streaming import ingest

    problems = [("missing_key", k) for k, e in (("schema", source), ("checkpoint", target)) if not e.get(k)]
    if str(target.get("mode") or "append").strip().lower() != "append":
        problems.append(("unsupported_key", "mode"))
    if _flag(target.get("singleFile", "false")):
        problems.append(("unsupported_key", "singleFile"))
    if specs.connection_type(source) != "filesystem":
        problems.append(("unknown_source_type", "streams read files"))
    ct = specs.connection_type(target)
    if ct != "filesystem" and ct not in jdbc.DRIVERS:
        problems.append(("unknown_target_type", target.get("connectionType")))
    if problems:
        raise specs.SpecError(problems)
    quarantine = target.get("quarantine")
    stream = ingest.read_stream(
        spark,
        source["filePath"],
        str(source["fileType"]),
        source["schema"],
        options=source.get("options"),
        corrupt_column=file_source.CORRUPT_COLUMN if quarantine else None,
        max_files_per_trigger=int(source.get("maxFilesPerTrigger", ingest.DEFAULT_FILES_PER_TRIGGER)),
    )
    all_steps = list(source.get("steps") or []) + list(target.get("steps") or []) + list(steps or [])
    layout = {k: target.get(key) for k, key in (("partition_by", "partitionBy"), ("options", "options"))}
    if quarantine:
        # Rejected records go raw to the quarantine; steps shape the good rows.
        to_files = ct == "filesystem"
        run = ingest.stream_with_quarantine(
            stream,
            target["filePath"] if to_files else ingest.append_to_jdbc(target),
            quarantine,
            target["checkpoint"],
            good=lambda rows: apply_steps(rows.drop(file_source.CORRUPT_COLUMN), all_steps),
            keep_lineage=to_files,
            **({"target_type": str(target["fileType"]), **layout} if to_files else {}),
        )
    elif ct == "filesystem":
        run = ingest.stream_files(
            apply_steps(stream, all_steps),
            target["filePath"],
            target["checkpoint"],
            target_type=str(target["fileType"]),
            **layout,
        )
    else:
        run = ingest.stream_to_jdbc(apply_steps(stream, all_steps), target, target["checkpoint"])
    return JobResult(specs.connection_type(source), ct, "append", run.rows_written or 0, specs.redact(target))


def run_job(spark: SparkSession, spec, steps=None) -> JobResult:
    """Check, read, reshape and write; return what was done.

    A source with ``"stream": "true"`` runs as an incremental load (see
    ``run_stream_job``).
    """
    endpoints = specs.load_spec(spec, spark)
    source = next((e for e in endpoints if specs.role(e) == "source"), {})
    if is_stream(source):
        problems = specs.check_spec(endpoints)
        if problems:
            raise specs.SpecError(problems)
        target = next(e for e in endpoints if specs.role(e) == "target")
        return run_stream_job(spark, source, target, "append", steps)
    source, target, mode = plan_job(spark, endpoints)
    all_steps = list(source.get("steps") or []) + list(target.get("steps") or []) + list(steps or [])
    df = apply_steps(read_source(spark, source), all_steps)
    rows = write_target(df, target, mode)
    result = JobResult(
        specs.connection_type(source), specs.connection_type(target), mode, rows, specs.redact(target)
    )
    log.info("job done: %s", result)
    return result
