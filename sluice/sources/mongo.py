"""Document collections through the MongoDB Spark connector (10.x).

The connector is not bundled with Spark; it must be on the classpath
(``spark.jars.packages``). Without it the read or write fails with Spark's
"data source not found" error, which ``require_connector`` turns into a clear
message before any work starts.
"""

from __future__ import annotations

from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.spec import password

FORMAT = "mongodb"
DEFAULT_PORT = 27017


def connection_uri(endpoint: dict) -> str:
    """``mongodb://user:password@host:port/``, with user and password URL-encoded."""
    if endpoint.get("url"):
        return str(endpoint["url"])
    host = endpoint["serverDetails"]
    port = endpoint.get("port") or DEFAULT_PORT
    user = quote_plus(str(endpoint.get("userName", "")))
    secret = quote_plus(password(endpoint))
    auth = f"{user}:{secret}@" if user else ""
    return f"mongodb://{auth}{host}:{port}/"


def mongo_options(endpoint: dict) -> dict:
    opts = {
        "connection.uri": connection_uri(endpoint),
        "database": str(endpoint["dataBaseName"]),
        "collection": str(endpoint["collection"]),
    }
    opts.update({k: str(v) for k, v in (endpoint.get("options") or {}).items()})
    return opts


def require_connector(spark: SparkSession) -> None:
    from sluice.sinks.files import known_format

    if not known_format(spark, FORMAT):
        raise RuntimeError(
            "the MongoDB Spark connector is not on the classpath; add "
            "org.mongodb.spark:mongo-spark-connector to spark.jars.packages"
        )


def read_mongo(spark: SparkSession, endpoint: dict, schema=None) -> DataFrame:
    """One row per document; nested documents become structs and arrays."""
    require_connector(spark)
    reader = spark.read.format(FORMAT).options(**mongo_options(endpoint))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()


def write_mongo(df: DataFrame, endpoint: dict, mode: str = "append") -> None:
    """Each row becomes one document; the store assigns the ``_id``."""
    require_connector(df.sparkSession)
    df.write.format(FORMAT).mode(mode).options(**mongo_options(endpoint)).save()
