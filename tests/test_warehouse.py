import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from sluice.landing import warehouse
from sluice.landing.records import FILE_PATH
from sluice.operators.history import versions
from sluice.operators.reconcile import control_totals
from sluice.plans.spec import check_spec

FILE_ID = lambda: F.regexp_extract(F.col(FILE_PATH), r"file_id=(\d+)", 1)
DAY = lambda n: dt.datetime(2026, 12, n)


def deliver(spark, folder, files):
    """Write each file's text and return the log of deliveries, one a day."""
    for n, text in files.items():
        os.makedirs(f"{folder}/file_id={n}")
        with open(f"{folder}/file_id={n}/part.csv", "w") as file:
            file.write(text)
    return spark.createDataFrame([(n, DAY(n)) for n in files], "file_id bigint, arrived_at timestamp_ntz")


PEOPLE = "id,first_name,last_name,email,phone,birth_date,city,country,joined_at,salary,notes\n"


def test_people_keep_every_version_and_rejects_stay_raw(spark, tmp):
    """The people are made up."""
    row = lambda i, city, notes="": f'{i},Ann,Lee,,,,{city},NL,,1,"{notes}"\n'
    log = deliver(
        spark,
        f"{tmp}/in",
        {
            1: PEOPLE + row(1, "Delft") + row(2, "Breda") + "x,too,short\n" + row("abc", "Ede", 'said ""no"", left'),
            2: PEOPLE + row(1, "Goes") + row(1, "Hoorn", "two\nlines") + row(2, "Breda"),
            3: PEOPLE + row(1, "Delft") + "\n" + row("", "Ede"),
        },
    )
    load = warehouse.load_people(spark, f"{tmp}/in", FILE_ID(), log, f"{tmp}/out")
    assert (load.good, load.rejected) == (6, 3)
    rows = spark.read.parquet(load.table).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.valid_from, r.valid_to, r.is_current, r.city, r.notes) for r in rows] == [
        (1, 1, DAY(1), DAY(2), False, "Delft", None),
        (1, 2, DAY(2), DAY(3), False, "Hoorn", "two\nlines"),
        (1, 3, DAY(3), None, True, "Delft", None),
        (2, 1, DAY(1), None, True, "Breda", None),
    ]
    raw = {r.raw.strip() for r in spark.read.parquet(load.records).filter("not good").collect()}
    assert "x,too,short" in raw and any('"said ""no"", left"' in r for r in raw)


def test_latest_correction_wins(spark, tmp):
    header = "staff_id,period,region,units,revenue,rating,recorded_at\n"
    log = deliver(
        spark,
        f"{tmp}/in",
        {
            1: header + '7,2025-01,N,1,"1,200.50",3,2025-02-01 10:00:00\n7,2025-01,N,2,5,3,\n8,2025-01, S ,,,,\n8,2025-02,S,many,1,1,\n',
            2: header + "7,2025-01,N,4,9.99,3,2025-02-01 10:00:00\n7,2025-01,N,5,8,3,2025-01-31 10:00:00\n,2025-01,N,1,1,1,\n",
        },
    )
    staff = spark.createDataFrame([(7, "Ann Lee", None)], "staff_id bigint, full_name string, dept string")
    load = warehouse.load_performance(spark, f"{tmp}/in", FILE_ID(), log, staff, f"{tmp}/out")
    assert (load.good, load.rejected) == (5, 2)
    rows = spark.read.parquet(load.table).orderBy("staff_id").collect()
    assert [(r.staff_id, r.region, r.units, r.revenue, r.full_name) for r in rows] == [
        (7, "N", 4, Decimal("9.99"), "Ann Lee"),
        (8, "S", None, None, None),
    ]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp}/out/unknown_staff").collect()] == [(8, 1)]


def test_null_is_a_value_of_its_own_in_versions(spark):
    rows = spark.createDataFrame([(1, d, v) for d, v in enumerate([None, None, "a", "a", None])], "id int, at int, v string")
    found = versions(rows, ["id"], "at", ["at"], ["v"]).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.is_current, r.v) for r in found] == [
        (1, 0, 2, False, None), (2, 2, 4, False, "a"), (3, 4, None, True, None)
    ]


def test_totals_show_what_an_output_lacks(spark):
    rows = lambda *r: spark.createDataFrame(r, "day int, amount double")
    found = control_totals({"read": rows((1, 0.1), (1, 0.2), (2, None)), "loaded": rows((1, 0.1))}, F.col("day"), F.col("amount"))
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1, Decimal("0.30"), Decimal("0.10")), (2, 1, 0, Decimal("0.00"), Decimal("0.00"))}


def test_query_and_password_from_the_environment_replace_keys():
    source = {"type": "source", "connectionType": "postgresql", "userName": "u", "dataBaseName": "d"}
    target = {"type": "target", "connectionType": "fileSystem", "filePath": "/t", "fileType": "csv"}
    assert check_spec([source | {"query": "select 1", "passwordEnv": "PG"}, target]) == []
    assert ("missing_key", "tableName") in check_spec([source | {"passwordEnv": "PG"}, target])
    into = source | {"type": "target", "query": "select 1", "password": "made-up"}
    assert ("missing_key", "tableName") in check_spec([target | {"type": "source"}, into])
