import os


from sluice.sources.files import CORRUPT_COLUMN
from sluice.streaming import ingest


def _drop(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    tmp_name = os.path.join(folder, f".{name}.tmp")
    with open(tmp_name, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.replace(tmp_name, os.path.join(folder, name))


def test_each_file_once_across_restarts(spark, tmp):
    src, tgt, ckpt = f"{tmp}/in", f"{tmp}/out", f"{tmp}/ckpt"
    schema = "k int, v string"

    def run():
        return ingest.stream_files(ingest.read_stream(spark, src, "csv", schema), tgt, ckpt)

    _drop(src, "a.csv", "k,v\n1,a\n2,b\n")
    assert run().input_rows == 2
    _drop(src, "b.csv", "k,v\n3,c\n2,b\n")
    assert run().input_rows == 2
    assert run().input_rows == 0
    assert sorted(tuple(r) for r in spark.read.parquet(tgt).collect()) == [(1, "a"), (2, "b"), (2, "b"), (3, "c")]


def test_quarantine_stream(spark, tmp):
    src, good, bad, ckpt = f"{tmp}/in", f"{tmp}/good", f"{tmp}/bad", f"{tmp}/ckpt"
    # Made-up file with a short record and a value of the wrong type.
    _drop(src, "a.csv", "k,v\n1,a\nzz,b\n3\n4,d\n")
    stream = ingest.read_stream(spark, src, "csv", "k int, v string", corrupt_column=CORRUPT_COLUMN)
    ingest.stream_with_quarantine(stream, good, bad, ckpt)
    _drop(src, "b.csv", "k,v\n5,e\n")
    stream = ingest.read_stream(spark, src, "csv", "k int, v string", corrupt_column=CORRUPT_COLUMN)
    ingest.stream_with_quarantine(stream, good, bad, ckpt)
    g = spark.read.parquet(good)
    assert sorted(r.k for r in g.collect()) == [1, 4, 5]
    b = spark.read.json(bad)
    assert sorted((r.record_no, r.raw) for r in b.collect()) == [(2, "zz,b"), (3, "3")]


def test_stream_from_a_job_spec(spark, tmp):
    import pytest

    from sluice.plans.job import run_job
    from sluice.plans.spec import SpecError

    src, tgt = f"{tmp}/in", f"{tmp}/out"
    spec = [
        {"type": "source", "connectionType": "fileSystem", "filePath": src, "fileType": "csv",
         "stream": "true", "schema": "k int, v string", "steps": [{"op": "filter", "column": "v", "value": "a"}]},
        {"type": "target", "connectionType": "fileSystem", "filePath": tgt, "fileType": "parquet",
         "checkpoint": f"{tmp}/ckpt"},
    ]
    _drop(src, "a.csv", "k,v\n1,a\n2,b\n")
    assert run_job(spark, spec).rows_written == 1
    _drop(src, "b.csv", "k,v\n3,a\n")
    assert run_job(spark, spec).rows_written == 1
    assert run_job(spark, spec).rows_written == 0
    assert sorted(r.k for r in spark.read.parquet(tgt).collect()) == [1, 3]
    no_checkpoint = [dict(spec[0]), {k: v for k, v in spec[1].items() if k != "checkpoint"}]
    with pytest.raises(SpecError):
        run_job(spark, no_checkpoint)


def test_stream_spec_with_quarantine(spark, tmp):
    from sluice.plans.job import run_job

    src = f"{tmp}/in"
    spec = [
        {"type": "source", "connectionType": "fileSystem", "filePath": src, "fileType": "csv",
         "stream": "true", "schema": "k int, v string"},
        {"type": "target", "connectionType": "fileSystem", "filePath": f"{tmp}/good", "fileType": "parquet",
         "checkpoint": f"{tmp}/ckpt", "quarantine": f"{tmp}/bad"},
    ]
    # Made-up file: a value of the wrong type and a short record.
    _drop(src, "a.csv", "k,v\n1,a\nzz,b\n3\n")
    run_job(spark, spec)
    run_job(spark, spec)
    assert sorted(r.k for r in spark.read.parquet(f"{tmp}/good").collect()) == [1]
    assert sorted(r.raw for r in spark.read.json(f"{tmp}/bad").collect()) == ["3", "zz,b"]
