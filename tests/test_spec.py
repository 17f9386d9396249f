import json

import pytest

from sluice.plans import spec as specs
from sluice.plans.job import plan_job


def _fs(kind, **kw):
    d = {"type": kind, "connectionType": "fileSystem", "filePath": "/x", "fileType": "csv"}
    d.update(kw)
    return d


def test_clean_spec_has_no_problem():
    assert specs.check_spec([_fs("source"), _fs("target")]) == []


def test_shape_problems():
    assert ("no_source", None) in specs.check_spec([_fs("target")])
    assert ("many_targets", None) in specs.check_spec([_fs("source"), _fs("target"), _fs(" Target ")])


def test_unknown_types_and_missing_keys():
    src = {"type": "source", "connectionType": "Oracle"}
    tgt = {"type": "target", "connectionType": "POSTGRESQL", "userName": "u", "password": ""}
    problems = specs.check_spec([src, tgt])
    assert ("unknown_source_type", "Oracle") in problems
    assert ("missing_key", "dataBaseName") in problems
    assert ("missing_key", "password") not in problems


def test_spec_source_file_type_rule():
    problems = specs.check_spec([_fs("source", fileType="xlsx"), _fs("target")], specs.SPEC_SOURCE_FILE_TYPES)
    assert problems == [("unknown_source_type", "xlsx")]


def test_save_modes():
    assert specs.save_mode({"connectionType": "mysql"}) == "append"
    assert specs.save_mode({"connectionType": "AwsPostgreSQL"}) == "overwrite"
    assert specs.save_mode({"connectionType": "fileSystem", "mode": "overwrite"}) == "overwrite"


def test_redact_hides_password():
    assert specs.redact({"password": "s3cret", "userName": "u"})["password"] == "***"


def test_plan_rejects_before_reading():
    with pytest.raises(specs.SpecError):
        plan_job(None, [_fs("source"), {"type": "target", "connectionType": "ftp"}])


def test_spec_from_file(tmp):
    path = f"{tmp}/job.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump([_fs("target"), _fs("source")], fh)
    endpoints = specs.load_spec(path)
    assert [specs.role(e) for e in endpoints] == ["target", "source"]
    assert specs.check_spec(endpoints) == []


def test_command_line_runs_and_rejects(spark, tmp, capsys):
    from sluice.__main__ import main

    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(f"{tmp}/src")
    good = f"{tmp}/good.json"
    with open(good, "w", encoding="utf-8") as fh:
        json.dump([
            {"type": "source", "connectionType": "fileSystem", "filePath": f"{tmp}/src", "fileType": "parquet"},
            {"type": "target", "connectionType": "fileSystem", "filePath": f"{tmp}/out", "fileType": "csv"},
        ], fh)
    assert main([good]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["status"] == "done" and first["rows_written"] == 1
    assert main([good]) == 1
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert again["status"] == "rejected"


def test_missing_or_broken_spec_file(tmp):
    with pytest.raises(FileNotFoundError):
        specs.load_spec(f"{tmp}/nope.json")
    with open(f"{tmp}/broken.json", "w", encoding="utf-8") as fh:
        fh.write('[{"type": "source"')
    with pytest.raises(specs.SpecError):
        specs.load_spec(f"{tmp}/broken.json")


def test_command_line_check_only_reads_nothing(tmp, capsys, spark):
    from sluice.__main__ import main

    spec = f"{tmp}/job.json"
    with open(spec, "w", encoding="utf-8") as fh:
        json.dump([
            {"type": "source", "connectionType": "fileSystem", "filePath": f"{tmp}/missing", "fileType": "csv"},
            {"type": "target", "connectionType": "fileSystem", "filePath": f"{tmp}/out", "fileType": "orc"},
        ], fh)
    assert main(["--check-only", spec]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["status"] == "ok" and out["save_mode"] == "errorifexists"
    assert main(["--check-only", f"{tmp}/nope.json"]) == 1
