"""Stream jobs run from a spec: every key is honoured or rejected."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from sluice.landing import families, feeds
from sluice.landing.records import read_json_records
from sluice.plans import spec as specs
from sluice.plans.job import run_job
from sluice.sources import jdbc
from sluice.sources.files import read_csv
from sluice.streaming import ingest

SCHEMA = "id int, note string, at timestamp_ntz, day string"
ROWS = 'id,note,at,day\n1,"two\nlines, ""quoted""",2026-01-02 03:04:05.123456,mon\n2, padded ,2026-01-02 03:04:05,tue\n'


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def job(tmp, file_type="csv", **target):
    return [
        {"type": "source", "connectionType": "fileSystem", "filePath": f"{tmp}/in", "fileType": "csv", "stream": "true", "schema": SCHEMA},
        {"type": "target", "connectionType": "fileSystem", "filePath": f"{tmp}/out", "fileType": file_type, "checkpoint": f"{tmp}/ckpt", **target},
    ]


def test_csv_target_reads_back_without_loss(spark, tmp):
    write(f"{tmp}/in/a.csv", ROWS)
    assert run_job(spark, job(tmp)).rows_written == 2
    write(f"{tmp}/in/b.csv", ROWS)
    assert run_job(spark, job(tmp)).rows_written == 2
    back = read_csv(spark, f"{tmp}/out", SCHEMA).collect()
    assert len(back) == 4
    assert {tuple(r) for r in back} == {
        (1, 'two\nlines, "quoted"', dt.datetime(2026, 1, 2, 3, 4, 5, 123456), "mon"),
        (2, " padded ", dt.datetime(2026, 1, 2, 3, 4, 5), "tue"),
    }


def test_partitions_and_options_are_honoured(spark, tmp):
    write(f"{tmp}/in/a.csv", ROWS)
    run_job(spark, job(tmp, partitionBy=["day"], options={"sep": "|"}))
    assert {d for d in os.listdir(f"{tmp}/out") if d.startswith("day=")} == {"day=mon", "day=tue"}
    assert read_csv(spark, f"{tmp}/out", options={"sep": "|"}).columns == ["id", "note", "at", "day"]


def test_quarantine_counts_good_rows_and_keeps_partitions(spark, tmp):
    write(f"{tmp}/in/a.csv", "id,note,at,day\n1,good,,mon\nx,bad type,,mon\n3,short\n")
    result = run_job(spark, job(tmp, "parquet", quarantine=f"{tmp}/bad", partitionBy=["day"]))
    assert result.rows_written == 1
    good = spark.read.parquet(f"{tmp}/out").collect()
    assert [(r.id, r.day, r.record_no) for r in good] == [(1, "mon", 1)]
    bad = spark.read.json(f"{tmp}/bad").collect()
    assert sorted((r.record_no, r.raw) for r in bad) == [(2, "x,bad type,,mon"), (3, "3,short")]


def test_quarantine_for_a_table_leaves_only_good_rows(spark, tmp, monkeypatch):
    tables = []
    monkeypatch.setattr(ingest, "write_jdbc", lambda df, endpoint, mode: tables.append((mode, df.columns, df.collect())))
    write(f"{tmp}/in/a.csv", "id,note,at,day\n1,good,,mon\nx,bad type,,mon\n")
    spec = job(tmp)
    spec[1] = {
        "type": "target", "connectionType": "postgresql", "userName": "u", "password": "p", "dataBaseName": "d",
        "schemaName": "s", "tableName": "t", "checkpoint": f"{tmp}/ckpt", "quarantine": f"{tmp}/bad",
    }
    assert run_job(spark, spec).rows_written == 1
    [(mode, columns, rows)] = tables
    assert (mode, columns, [r.id for r in rows]) == ("append", ["id", "note", "at", "day"], [1])
    assert [r.raw for r in spark.read.json(f"{tmp}/bad").collect()] == ["x,bad type,,mon"]


def test_nested_columns_reach_tables_as_text(spark, tmp, monkeypatch):
    types = []
    monkeypatch.setattr(ingest, "write_jdbc", lambda df, endpoint, mode: types.append((dict(df.dtypes), df.collect())))
    write(f"{tmp}/in/a.json", '{"tags": ["a", "b"]}\n')
    stream = ingest.read_stream(spark, f"{tmp}/in", "json", "tags array<string>")
    ingest.stream_to_jdbc(stream, {}, f"{tmp}/ckpt")
    assert types == [({"tags": "string"}, [('["a","b"]',)])]


@pytest.mark.parametrize("key", [{"mode": "overwrite"}, {"singleFile": "true"}])
def test_keys_that_streams_cannot_follow_are_rejected(spark, tmp, key):
    with pytest.raises(specs.SpecError, match=next(iter(key))):
        run_job(spark, job(tmp, **key))


def test_batch_csv_source_infers_types_unless_told_otherwise(spark, tmp):
    write(f"{tmp}/in/a.csv", ROWS)

    def loaded(name, **source):
        spec = [
            {"type": "source", "connectionType": "fileSystem", "filePath": f"{tmp}/in", "fileType": "csv", **source},
            {"type": "target", "connectionType": "fileSystem", "filePath": f"{tmp}/{name}", "fileType": "parquet"},
        ]
        assert run_job(spark, spec).rows_written == 2
        return spark.read.parquet(f"{tmp}/{name}")

    inferred = loaded("inferred")
    assert dict(inferred.dtypes)["id"] == "int" and dict(inferred.dtypes)["at"].startswith("timestamp")
    assert 'two\nlines, "quoted"' in {r.note for r in inferred.collect()}
    assert set(dict(loaded("text", inferSchema="false").dtypes).values()) == {"string"}
    assert dict(loaded("declared", schema=SCHEMA.replace("id int", "id bigint")).dtypes)["id"] == "bigint"


def test_spec_file_is_read_from_any_file_system(spark, tmp):
    import json

    write(f"{tmp}/in/a.csv", ROWS)
    spec = job(tmp, "parquet")
    write(f"{tmp}/job.json", json.dumps(spec, indent=1))
    assert run_job(spark, f"file://{tmp}/job.json").rows_written == 2
    with pytest.raises(FileNotFoundError):
        run_job(spark, f"file://{tmp}/none.json")


def test_missing_bounds_are_whole_numbers_around_the_range():
    assert jdbc.missing_bounds({}, Decimal("1.500"), Decimal("9.250")) == {"lowerBound": "1", "upperBound": "10"}
    assert jdbc.missing_bounds({"lowerBound": "5"}, 1, 9) == {"lowerBound": "5", "upperBound": "9"}
    assert jdbc.missing_bounds({}, None, None) == {"lowerBound": "0", "upperBound": "0"}
    assert jdbc.missing_bounds({}, dt.date(2026, 1, 1), dt.date(2026, 2, 1)) == {"lowerBound": "2026-01-01", "upperBound": "2026-02-01"}


@pytest.mark.parametrize("line", ['{"_id": {"$oid": "a"}, "points": 5}', '{"_id": {"$oid": "b"}, "address": {"city": "Rom"}}'])
def test_member_types_do_not_follow_the_data(spark, tmp, line):
    write(f"{tmp}/in/m.jsonl", line + "\n{broken\n")
    out = feeds.flatten_member_export(read_json_records(spark, f"{tmp}/in", families.MEMBERS_JSON, numbered=False))
    types = dict(out.dtypes)
    assert (types["points"], types["address"]) == ("string", "struct<city:string,country:string,postcode:string>")
    assert out.count() == 2 and out.filter("corrupt_record = '{broken'").count() == 1
