import datetime as dt
import os
from sluice.landing.infer import infer_types
from sluice.landing.records import json_line_counts, read_csv_records


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


# Made-up account files: a quoted multi-line field, a short and a long record,
# a bad date, an empty line and a file with a byte-order mark and CRLF.
FILE_A = 'acc,person,opened\nA1,10,2020-01-01\nA2,11,"2020-\n01-02"\nA3,12\n\nA4,13,2020-01-04,x\n'
FILE_B = "﻿acc,person,opened\r\nB1,20,2021-02-03\r\nB2,abc,2021-02-04\r\n"


def test_records_are_numbered_in_file_order(spark, tmp):
    _write(f"{tmp}/in/a", "a.csv", FILE_A)
    _write(f"{tmp}/in/b", "b.csv", FILE_B)
    recs = read_csv_records(spark, f"{tmp}/in")
    got = sorted((os.path.basename(r.file_path), r.record_no, r.acc) for r in recs.collect())
    assert got == [
        ("a.csv", 1, "A1"), ("a.csv", 2, "A2"), ("a.csv", 3, "A3"), ("a.csv", 4, "A4"),
        ("b.csv", 1, "B1"), ("b.csv", 2, "B2"),
    ]


def test_json_line_counts(spark, tmp):
    # Made-up JSON lines: an empty line and a truncated record.
    _write(f"{tmp}/j", "m.jsonl", '{"a": 1}\n\n{"a": "x"}\n{"a": \n')
    (row,) = json_line_counts(spark, f"{tmp}/j").collect()
    assert (row.records, row.bad) == (3, 1)


def test_type_ladder(spark):
    rows = [("00123", "1.5", "true", "2024-01-02", "2024-01-02 03:04:05.123456", "x", None, "3000000000")]
    rows += [("7", "2", "FALSE", "2023-12-31", "2024-01-02", "", None, "1")]
    cols = ["i", "d", "b", "dt", "ts", "s", "e", "big"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.column_name: r.spark_type for r in infer_types(df, cols).collect()}
    assert got == {"i": "int", "d": "double", "b": "boolean", "dt": "date", "ts": "timestamp",
                   "s": "string", "e": "string", "big": "bigint"}


def test_numbering_across_splits_of_one_file(spark, tmp):
    from sluice.landing.records import read_json_records

    # A made-up JSON-lines file large enough to be read as several splits.
    _write(f"{tmp}/j", "big.jsonl", "".join('{"k": %d}\n' % i for i in range(60000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        recs = read_json_records(spark, f"{tmp}/j", "k int")
        assert recs.rdd.getNumPartitions() > 1
        assert all(r.record_no == r.k + 1 for r in recs.select("k", "record_no").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
