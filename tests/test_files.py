import datetime as dt
import decimal
import os

import pytest

from sluice.functions.columns import encode_nested_as_json
from sluice.plans.job import run_job
from sluice.sinks.files import write_files
from sluice.sources.files import read_csv

ODD_SCHEMA = "id bigint, s string, amount decimal(10,2), at timestamp_ntz, d date"

# Made-up rows with every kind of text a CSV writer can get wrong.
ODD_ROWS = [
    (1, "  padded  ", decimal.Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5, 123456), dt.date(2024, 1, 2)),
    (2, "", decimal.Decimal("-0.01"), dt.datetime(2024, 1, 2, 3, 4, 5), None),
    (3, None, None, None, dt.date(1999, 12, 31)),
    (4, 'say "hi", then\nleave', decimal.Decimal("12345678.90"), dt.datetime(2000, 2, 29, 0, 0, 0, 1), None),
    (5, "Ünïcødé — ✓, 漢字", decimal.Decimal("0.00"), None, None),
    (6, "carriage\r\nreturn", None, None, None),
    (7, "\\N", None, None, None),
]


def _spec(src, tgt, src_type="parquet", tgt_type="csv", **target):
    t = {"type": "target", "connectionType": "fileSystem", "filePath": tgt, "fileType": tgt_type}
    t.update(target)
    return [{"type": "source", "connectionType": "fileSystem", "filePath": src, "fileType": src_type}, t]


def test_lossless_csv_round_trip(spark, tmp):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    n = write_files(df, f"{tmp}/out", "csv")
    assert n == len(ODD_ROWS)
    back = read_csv(spark, f"{tmp}/out", ODD_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_job_single_file_and_existing_target(spark, tmp):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA).repartition(3)
    df.write.parquet(f"{tmp}/src")
    spec = _spec(f"{tmp}/src", f"{tmp}/tgt", singleFile="true")
    result = run_job(spark, spec)
    assert result.rows_written == len(ODD_ROWS) and result.save_mode == "errorifexists"
    files = [f for f in os.listdir(f"{tmp}/tgt") if not f.startswith((".", "_"))]
    assert len(files) == 1
    with open(os.path.join(f"{tmp}/tgt", files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,s,amount,at,d"
    before = sorted(os.listdir(f"{tmp}/tgt"))
    with pytest.raises(FileExistsError):
        run_job(spark, spec)
    assert sorted(os.listdir(f"{tmp}/tgt")) == before


def test_large_csv_targets_are_cut_into_files_of_bounded_length(spark, tmp, monkeypatch):
    monkeypatch.setattr("sluice.sinks.files.CSV_ROWS_PER_FILE", 10)
    rows = spark.range(95).coalesce(1)
    count = lambda path: sum(f.startswith("part-") for f in os.listdir(path))
    assert write_files(rows, f"{tmp}/cut", "csv") == 95 and count(f"{tmp}/cut") == 10
    assert sorted(r.id for r in read_csv(spark, f"{tmp}/cut", "id bigint").collect()) == list(range(95))
    assert write_files(rows, f"{tmp}/one", "csv", single_file=True) == 95 and count(f"{tmp}/one") == 1
    assert write_files(rows, f"{tmp}/own", "csv", options={"maxRecordsPerFile": 50}) == 95 and count(f"{tmp}/own") == 2


def test_unknown_target_format_fails_before_reading(spark, tmp):
    from sluice.plans.spec import SpecError

    with pytest.raises(SpecError):
        run_job(spark, _spec(f"{tmp}/does-not-exist", f"{tmp}/tgt", tgt_type="nosuchformat"))


def test_orc_and_json_targets(spark, tmp):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    df.write.parquet(f"{tmp}/src")
    run_job(spark, _spec(f"{tmp}/src", f"{tmp}/orc", tgt_type="orc"))
    assert sorted(spark.read.orc(f"{tmp}/orc").collect()) == sorted(df.collect())
    run_job(spark, _spec(f"{tmp}/src", f"{tmp}/json", tgt_type="json"))
    assert sorted(spark.read.schema(ODD_SCHEMA).json(f"{tmp}/json").collect()) == sorted(df.collect())


def test_nested_columns_become_json_text(spark):
    df = spark.createDataFrame(
        [(1, {"a": "x", "b": None}, ["p", "q"]), (2, None, [])],
        "id int, s struct<a:string,b:string>, t array<string>",
    )
    rows = {r.id: r for r in encode_nested_as_json(df).collect()}
    assert rows[1].s == '{"a":"x"}' and rows[1].t == '["p","q"]'
    assert rows[2].s is None and rows[2].t == "[]"


def test_csv_reader_handles_bom_crlf_and_short_rows(spark, tmp):
    # A made-up landing file: byte-order mark, CRLF line ends, an empty line,
    # a quoted line break, a short record and one with an extra field.
    raw = '﻿a,b,c\r\n1,"x\r\ny",2024-01-01 10:00:00.5\r\n\r\n2,zz\r\n3,"q""q",,extra\r\n'
    os.makedirs(f"{tmp}/land")
    with open(f"{tmp}/land/f.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(raw)
    rows = read_csv(spark, f"{tmp}/land", "a int, b string, c timestamp_ntz").orderBy("a").collect()
    assert [(r.a, r.b) for r in rows] == [(1, "x\ny"), (2, "zz"), (3, 'q"q')]
    assert rows[0].c == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert rows[1].c is None and rows[2].c is None


def test_json_array_files_give_one_row_per_element(spark, tmp):
    from sluice.sources.files import read_json

    # Made-up job-spec files: endpoint objects in either order, differing keys.
    os.makedirs(f"{tmp}/specs")
    with open(f"{tmp}/specs/a.json", "w", encoding="utf-8") as fh:
        fh.write('[\n {"type": "target", "fileType": "csv"},\n {"type": "source", "tableName": "t"}\n]\n')
    with open(f"{tmp}/specs/b.json", "w", encoding="utf-8") as fh:
        fh.write('[{"type": "source", "connectionType": "mysql"}]')
    df = read_json(spark, f"{tmp}/specs", multi_line=True)
    assert sorted(df.columns) == ["connectionType", "fileType", "tableName", "type"]
    rows = {(r.type, r.fileType, r.tableName, r.connectionType) for r in df.collect()}
    assert rows == {("source", None, None, "mysql"), ("source", None, "t", None), ("target", "csv", None, None)}


def test_inferred_csv_types_follow_spark(spark, tmp):
    # Made-up values that show inference: a leading zero, a 20-digit integer.
    os.makedirs(f"{tmp}/inf")
    with open(f"{tmp}/inf/f.csv", "w", encoding="utf-8") as fh:
        fh.write("zip,d,b,big,amt,e\n00123,2024-01-02,true,12345678901234567890,1.50,\n")
    df = read_csv(spark, f"{tmp}/inf", lossless=False)
    types = dict(df.dtypes)
    assert types["zip"] == "int" and types["b"] == "boolean" and types["amt"] == "double"
    assert types["big"] == "decimal(20,0)" and types["e"] == "string"
    assert df.first().zip == 123
