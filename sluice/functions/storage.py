"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or set as checkpoint folder.

    A session that runs on one machine gets a new temporary folder if it has
    none. On a cluster that would be a different disk for every executor, so
    there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there.

    Later plans read the result instead of computing it again, know its true
    size, and see fixed row order and partition numbers. The files stay until
    the caller clears the shared folder, since results are read from them
    lazily.
    """
    return _written(df, f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the files go at the end of the block. Store what is made of them before."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    try:
        yield _written(df, path)
    finally:
        own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)


@contextmanager
def broadcast_meanwhile(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Send ``value`` to all tasks of the block. Executors keep a copy on disk, which goes at its end."""
    sent = spark.sparkContext.broadcast(value)
    try:
        yield sent
    finally:
        sent.destroy()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it ends.

    Otherwise they stay until the driver collects its garbage, so that a chain of
    stored tables takes the disk space of all its steps together.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
