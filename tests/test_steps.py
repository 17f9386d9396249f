import pytest

from sluice.operators import steps


@pytest.fixture()
def people(spark):
    # Made-up rows, with a null, a repeat and a dotted column name.
    return spark.createDataFrame(
        [(1, "Ann", "x"), (2, None, "y"), (2, None, "y"), (3, "Bo", None)],
        "id int, Name string, `a.b` string",
    )


def test_select_keeps_order_and_typed_spelling(people):
    out = steps.select_columns(people, ["NAME", "ID"])
    assert out.columns == ["NAME", "ID"]
    assert sorted(out.collect(), key=lambda r: r.ID)[0].NAME == "Ann"


def test_select_dotted_top_level_name(people):
    assert steps.select_columns(people, ["a.b"]).count() == 4


def test_select_errors(people):
    with pytest.raises(ValueError):
        steps.select_columns(people, [])
    with pytest.raises(ValueError):
        steps.select_columns(people, ["nope"])


def test_limit_bounds(people):
    assert steps.limit_rows(people, 0).count() == 0
    assert steps.limit_rows(people, 10).count() == 4
    with pytest.raises(ValueError):
        steps.limit_rows(people, -1)


def test_limit_with_keys_is_first_n(people):
    rows = steps.limit_rows(people, 2, ["id"]).collect()
    assert [r.id for r in rows] == [1, 2]


def test_limit_select(people):
    out = steps.limit_select(people, 3, ["name"], ["id"])
    assert out.columns == ["name"] and out.count() == 3
    with pytest.raises(ValueError):
        steps.limit_select(people, 3, ["missing"])


def test_filter_equal_is_case_sensitive_and_drops_nulls(people):
    assert steps.filter_equal(people, "name", "Ann").count() == 1
    assert steps.filter_equal(people, "name", "ann").count() == 0


def test_distinct_keeps_null_as_value(people):
    assert steps.distinct_rows(people, ["name"]).count() == 3


def test_apply_steps_unknown(people):
    with pytest.raises(ValueError):
        steps.apply_steps(people, [{"op": "explode"}])
