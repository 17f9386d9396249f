"""The job spec: endpoint vocabulary, required keys and save-mode defaults.

A job spec is a JSON array of endpoint objects. Each object has a ``type``
(``source`` or ``target``) and a ``connectionType``; the other keys depend on
the connection type. All values are strings.

Optional keys understood by the engine, beyond the original vocabulary:
``host``, ``port``, ``url``, ``query``, ``schema`` (DDL), ``mode``,
``options`` (object of reader or writer options), ``partitionBy`` (list),
``singleFile`` (``"true"``), ``steps`` (list of reshaping steps),
``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` for
parallel JDBC reads, ``passwordEnv`` (name of an environment variable that
holds the password), and ``stream`` with ``checkpoint`` (and optionally
``quarantine``) for incremental loads.
"""

from __future__ import annotations

import json
import os

# Connection types, lower case. Matching is case-insensitive.
CONNECTION_TYPES = ("filesystem", "postgresql", "awspostgresql", "mysql", "mongodb")

# Keys each connection type requires; a present key counts even when empty.
REQUIRED_KEYS = {
    "filesystem": ("filePath", "fileType"),
    "postgresql": ("userName", "password", "dataBaseName", "schemaName", "tableName"),
    "awspostgresql": ("userName", "password", "dataBaseName", "schemaName", "tableName"),
    "mysql": ("userName", "password", "dataBaseName", "schemaName", "tableName"),
    "mongodb": ("userName", "password", "serverDetails", "dataBaseName", "collection"),
}

# File types a spec may name for a file source, as the original tool checks.
SPEC_SOURCE_FILE_TYPES = ("csv", "parquet")

# File types the engine itself can read as a source.
READABLE_FILE_TYPES = ("csv", "parquet", "json", "jsonl", "orc", "text", "avro", "xml")

# Save mode of each target type when the spec names none.
DEFAULT_SAVE_MODE = {
    "filesystem": "errorifexists",
    "postgresql": "append",
    "mysql": "append",
    "mongodb": "append",
    "awspostgresql": "overwrite",
}

# Keys parsed out of every endpoint object, in output order.
ENDPOINT_KEYS = (
    "type",
    "connectionType",
    "filePath",
    "fileType",
    "userName",
    "password",
    "dataBaseName",
    "schemaName",
    "tableName",
    "serverDetails",
    "collection",
    "query",
)

SECRET_KEYS = ("password",)


class SpecError(ValueError):
    """A job spec that cannot run; ``problems`` lists (problem, detail) pairs."""

    def __init__(self, problems):
        self.problems = list(problems)
        text = ", ".join(p if d is None else f"{p}: {d}" for p, d in self.problems)
        super().__init__(f"invalid job spec: {text}")


def _read_text(spark, path: str) -> str:
    """The text of a spec file on any file system that Spark reads."""
    if spark is None:
        if not os.path.isfile(path):
            raise FileNotFoundError(f"job spec not found: {path}")
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(file):
        raise FileNotFoundError(f"job spec not found: {path}")
    return spark.read.text(path, wholetext=True).first()["value"]


def load_spec(spec, spark=None) -> list[dict]:
    """Accept a list of endpoint dicts, JSON text, or a path to a JSON file.

    With a session the path may be on any file system that Spark reads.
    """
    if isinstance(spec, (list, tuple)):
        return [dict(e) for e in spec]
    if isinstance(spec, dict):
        return [dict(spec)]
    text = str(spec)
    if not text.lstrip().startswith(("[", "{")):
        text = _read_text(spark, text)
    try:
        value = json.loads(text)
    except ValueError as exc:
        raise SpecError([("unparseable", str(exc))]) from exc
    if isinstance(value, dict):
        value = [value]
    if not isinstance(value, list):
        raise SpecError([("not_array", None)])
    return [dict(e) for e in value if isinstance(e, dict)]


def role(endpoint: dict) -> str | None:
    t = endpoint.get("type")
    if not isinstance(t, str):
        return None
    t = t.strip().lower()
    return t if t in ("source", "target") else None


def replaced_by(role: str, key: str) -> tuple[str, ...]:
    """Keys that stand in for a required one: a source may run a query, and a password may lie in the environment."""
    if key == "password":
        return ("passwordEnv",)
    return ("query",) if role == "source" and key in ("schemaName", "tableName") else ()


def check_spec(endpoints: list[dict], source_file_types=READABLE_FILE_TYPES) -> list[tuple]:
    """Problems of one parsed spec, with the rules of ``sluice.plans.spec_table``.

    Used by the job runner on its single spec before anything is read. The table
    version applies the same rules to a whole table of specs in Spark, but does
    not accept the alternative keys of ``replaced_by``.
    """
    problems = []
    sources = [e for e in endpoints if role(e) == "source"]
    targets = [e for e in endpoints if role(e) == "target"]
    for kind, group in (("source", sources), ("target", targets)):
        if not group:
            problems.append((f"no_{kind}", None))
        elif len(group) > 1:
            problems.append((f"many_{kind}s", None))
    for kind, group in (("source", sources), ("target", targets)):
        for e in group:
            ct = e.get("connectionType")
            ctl = ct.lower() if isinstance(ct, str) else None
            if ctl not in CONNECTION_TYPES:
                problems.append((f"unknown_{kind}_type", ct))
                continue
            for key in REQUIRED_KEYS[ctl]:
                if key not in e and not any(other in e for other in replaced_by(kind, key)):
                    problems.append(("missing_key", key))
            ft = e.get("fileType")
            if kind == "source" and ctl == "filesystem" and isinstance(ft, str):
                if ft.lower() not in source_file_types:
                    problems.append(("unknown_source_type", ft))
    seen, out = set(), []
    for p in problems:
        if p not in seen:
            seen.add(p)
            out.append(p)
    return out


def connection_type(endpoint: dict) -> str:
    return str(endpoint.get("connectionType", "")).lower()


def save_mode(target: dict) -> str:
    """The target's ``mode`` key, else the default of its connection type."""
    mode = target.get("mode")
    if isinstance(mode, str) and mode.strip():
        return mode.strip()
    return DEFAULT_SAVE_MODE[connection_type(target)]


def password(endpoint: dict) -> str:
    """The password, from ``passwordEnv`` when given, else the spec itself."""
    env = endpoint.get("passwordEnv")
    if env:
        return os.environ.get(env, "")
    return str(endpoint.get("password", ""))


def redact(endpoint: dict) -> dict:
    """A copy safe to log: secrets replaced."""
    return {k: ("***" if k in SECRET_KEYS else v) for k, v in endpoint.items()}
