import pytest

from sluice.sources import jdbc, mongo


def _pg(**kw):
    ep = {"connectionType": "PostgreSQL", "userName": "loader", "password": "pw",
          "dataBaseName": "wh", "schemaName": "Staging", "tableName": "newToday"}
    ep.update(kw)
    return ep


def test_postgres_table_quotes_schema_only():
    opts = jdbc.jdbc_options(_pg())
    assert opts["url"] == "jdbc:postgresql://localhost:5432/wh"
    assert opts["dbtable"] == '"Staging".newToday'
    assert opts["driver"] == "org.postgresql.Driver"


def test_mysql_ignores_schema():
    opts = jdbc.jdbc_options(_pg(connectionType="mysql", port="3307"))
    assert opts["url"] == "jdbc:mysql://localhost:3307/wh" and opts["dbtable"] == "newToday"


def test_rds_needs_host():
    with pytest.raises(ValueError):
        jdbc.jdbc_url(_pg(connectionType="AwsPostgreSQL"))
    assert jdbc.jdbc_url(_pg(connectionType="AwsPostgreSQL", host="db.example")).startswith("jdbc:postgresql://db.example:5432/")


def test_partitioned_and_query_reads():
    opts = jdbc.jdbc_options(_pg(partitionColumn="pu_zone", lowerBound="1", upperBound="300", numPartitions="8"))
    assert (opts["partitionColumn"], opts["numPartitions"]) == ("pu_zone", "8")
    q = jdbc.jdbc_options(_pg(query="select 1 as x"))
    assert q["query"] == "select 1 as x" and "dbtable" not in q
    both = jdbc.jdbc_options(_pg(query="select 1 as x", partitionColumn="x", lowerBound="0", upperBound="9", numPartitions="2"))
    assert both["dbtable"] == "(select 1 as x) src"
    with pytest.raises(ValueError):
        jdbc.jdbc_options(_pg(partitionColumn="x"))


def test_bad_names_rejected():
    with pytest.raises(ValueError):
        jdbc.table_name(_pg(tableName="x; drop table y"))
    with pytest.raises(ValueError):
        jdbc.table_name(_pg(schemaName='a"b'))


def test_password_from_environment(monkeypatch):
    monkeypatch.setenv("SLUICE_TEST_PW", "from-env")
    assert jdbc.jdbc_options(_pg(passwordEnv="SLUICE_TEST_PW"))["password"] == "from-env"


def test_mongo_uri_encodes_credentials():
    # Made-up credentials for the test.
    ep = {"userName": "a@b", "password": "p:w/d", "serverDetails": "mongo.example",
          "dataBaseName": "crm", "collection": "members"}
    opts = mongo.mongo_options(ep)
    assert opts["connection.uri"] == "mongodb://a%40b:p%3Aw%2Fd@mongo.example:27017/"
    assert (opts["database"], opts["collection"]) == ("crm", "members")


def test_missing_mongo_connector_is_clear(spark):
    with pytest.raises(RuntimeError, match="connector"):
        mongo.require_connector(spark)


def test_bounds_query_for_partitioned_reads():
    ep = _pg(partitionColumn="pu_zone", numPartitions="8")
    assert jdbc.bounds_query(ep) == 'SELECT MIN(pu_zone) AS lo, MAX(pu_zone) AS hi FROM "Staging".newToday'
    q = jdbc.bounds_query(_pg(partitionColumn="x", query="select x from t"))
    assert q.endswith("FROM (select x from t) src")
    with pytest.raises(ValueError):
        jdbc.bounds_query(_pg(partitionColumn="x; drop"))
    given = _pg(partitionColumn="pu_zone", numPartitions="8", lowerBound="1", upperBound="9")
    assert jdbc.with_bounds(None, given) is given
