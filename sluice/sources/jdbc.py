"""Relational sources and targets through Spark's JDBC data source.

PostgreSQL is addressed as database, schema and table. The schema name is
quoted (its case is kept) and the table name is not, so the server folds it to
lower case; a spec written for the original tool finds the same table. MySQL
is addressed as database and bare table name; ``schemaName`` is accepted and
ignored.

A whole-table read is one task unless the spec names a numeric
``partitionColumn`` with ``numPartitions`` (and optionally ``lowerBound`` and
``upperBound``; missing bounds are taken from the column's range by one
aggregate query in the database). Spark then issues one range query per
partition; the bounds only split the work, rows outside them and rows whose
column is null are still read. A
``query`` key runs that SQL inside the database and reads its result.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.spec import connection_type, password

DRIVERS = {
    "postgresql": "org.postgresql.Driver",
    "awspostgresql": "org.postgresql.Driver",
    "mysql": "com.mysql.cj.jdbc.Driver",
}
DEFAULT_PORTS = {"postgresql": 5432, "awspostgresql": 5432, "mysql": 3306}

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_$]*$")


def _checked(name: str, what: str) -> str:
    if not isinstance(name, str) or not _IDENT.match(name):
        raise ValueError(f"invalid {what}: {name!r}")
    return name


def jdbc_url(endpoint: dict) -> str:
    """The JDBC URL: ``url`` when given, else built from host, port and database."""
    if endpoint.get("url"):
        return str(endpoint["url"])
    ct = connection_type(endpoint)
    host = endpoint.get("host")
    if not host:
        if ct == "awspostgresql":
            raise ValueError("an awspostgresql endpoint needs a host")
        host = "localhost"
    port = int(endpoint.get("port") or DEFAULT_PORTS[ct])
    db = endpoint["dataBaseName"]
    kind = "mysql" if ct == "mysql" else "postgresql"
    return f"jdbc:{kind}://{host}:{port}/{db}"


def table_name(endpoint: dict) -> str:
    """``"Schema".table`` for PostgreSQL, the bare table name for MySQL."""
    ct = connection_type(endpoint)
    table = _checked(endpoint["tableName"], "table name")
    if ct == "mysql":
        return table
    schema = endpoint["schemaName"]
    if not isinstance(schema, str) or '"' in schema or not schema:
        raise ValueError(f"invalid schema name: {schema!r}")
    return f'"{schema}".{table}'


def jdbc_options(endpoint: dict, *, for_read: bool = True) -> dict:
    """Options for ``format("jdbc")``; the password never leaves this dict."""
    ct = connection_type(endpoint)
    opts = {
        "url": jdbc_url(endpoint),
        "driver": endpoint.get("driver") or DRIVERS[ct],
        "user": str(endpoint.get("userName", "")),
        "password": password(endpoint),
    }
    if for_read and endpoint.get("query"):
        opts["query"] = str(endpoint["query"])
    else:
        opts["dbtable"] = table_name(endpoint)
    if for_read and endpoint.get("partitionColumn"):
        if endpoint.get("query"):
            # Spark cannot combine "query" with a partition column; wrap it.
            opts.pop("query")
            opts["dbtable"] = f"({endpoint['query']}) src"
        for key in ("partitionColumn", "lowerBound", "upperBound", "numPartitions"):
            if endpoint.get(key) in (None, ""):
                raise ValueError(f"a partitioned read needs {key}")
            opts[key] = str(endpoint[key])
    for key in ("fetchsize", "batchsize", "numPartitions", "isolationLevel", "truncate"):
        if key in endpoint and key not in opts:
            opts[key] = str(endpoint[key])
    opts.update({k: str(v) for k, v in (endpoint.get("options") or {}).items()})
    return opts


def bounds_query(endpoint: dict) -> str:
    """SQL that the database answers with the partition column's range."""
    column = _checked(endpoint["partitionColumn"], "partition column")
    source = f"({endpoint['query']}) src" if endpoint.get("query") else table_name(endpoint)
    return f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source}"


def with_bounds(spark: SparkSession, endpoint: dict) -> dict:
    """Fill missing ``lowerBound``/``upperBound`` from the column's range.

    One small aggregate query runs inside the database; the bounds only
    split the work, so every row is still read.
    """
    if not endpoint.get("partitionColumn") or (endpoint.get("lowerBound") and endpoint.get("upperBound")):
        return endpoint
    probe = {k: v for k, v in endpoint.items() if k not in ("partitionColumn", "numPartitions")}
    probe["query"] = bounds_query(endpoint)
    row = spark.read.format("jdbc").options(**jdbc_options(probe)).load().first()
    return dict(endpoint, **missing_bounds(endpoint, row["lo"], row["hi"]))


def missing_bounds(endpoint: dict, lo, hi) -> dict:
    """The bounds an endpoint lacks, from the least and greatest value.

    Spark expects whole numbers for numeric columns, so these are rounded
    outwards. A bound that the endpoint names stays.
    """
    lo = 0 if lo is None else lo
    hi = lo if hi is None else hi
    if isinstance(lo, (int, float, Decimal)):
        lo, hi = math.floor(lo), math.ceil(hi)
    return {
        key: str(endpoint.get(key) or found) for key, found in (("lowerBound", lo), ("upperBound", hi))
    }


def read_jdbc(spark: SparkSession, endpoint: dict) -> DataFrame:
    """Read a table, a partitioned table or a query result."""
    endpoint = with_bounds(spark, endpoint)
    return spark.read.format("jdbc").options(**jdbc_options(endpoint)).load()


def write_jdbc(df: DataFrame, endpoint: dict, mode: str) -> None:
    """Append to, or replace, a table; Spark creates it when absent.

    Rows are inserted in batches from every partition in parallel. An append
    commits per partition, so a retried task may deliver its rows twice.
    """
    df.write.format("jdbc").mode(mode).options(**jdbc_options(endpoint, for_read=False)).save()
