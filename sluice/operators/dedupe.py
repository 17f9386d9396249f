"""Removal of exact repeated rows.

``distinct`` is a hash aggregation on all columns with partial aggregation
per task: copies of a row that sit in the same task collapse before the
shuffle, so even a row repeated across a third of the data ships one row per
task. Nulls compare equal to nulls, and -0.0 equals 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedupe_rows(df: DataFrame, columns=None) -> DataFrame:
    """Each distinct row once; with ``columns``, rows equal on those are repeats
    (one arbitrary row of each group is kept)."""
    if columns:
        return df.dropDuplicates(list(columns))
    return df.distinct()
