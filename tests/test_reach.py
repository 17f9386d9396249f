import json
import random
from decimal import Decimal

import pytest
from sluice.jobs.catalog import table
from sluice.landing.analysis import team_revenue
from sluice.operators.reach import reach_all, reach_from


def walk(links, start):
    """Fewest steps to everything behind ``start``, itself left out."""
    steps, ahead, n = {start: 0}, [start], 0
    while ahead:
        n += 1
        ahead = sorted({t for s, t in links if s in ahead and t is not None} - set(steps))
        steps.update(dict.fromkeys(ahead, n))
    del steps[start]
    return steps


@pytest.mark.parametrize("seed", [1, 2])
def test_reach(spark, seed):
    rng = random.Random(seed)
    # A long line that ends in a loop, random links beside it, links to itself, repeats and nulls.
    links = [(i, i + 1) for i in range(11)] + [(11, 8), (3, 3), (3, 4), (None, 2), (5, None)]
    links += [(rng.randrange(20, 32), rng.randrange(20, 32)) for _ in range(14)]
    df = spark.createDataFrame(links, "source int, target int")
    want = {(s, t, n) for s in range(32) for t, n in walk(links, s).items()}
    found = [tuple(r) for r in reach_all(df).select("source", "target", "steps").collect()]
    assert len(found) == len(set(found)) and set(found) == want
    for start in (0, 9, 21):
        found = reach_from(df, spark.createDataFrame([(start,)], "target int")).collect()
        assert sorted((r.target, r.steps) for r in found) == sorted(walk(links, start).items())


def test_nothing_to_reach(spark):
    empty = spark.createDataFrame([], "source int, target int")
    assert reach_all(empty).count() == 0
    assert reach_from(empty, spark.createDataFrame([(1,)], "target int")).count() == 0


def test_team_revenue(spark):
    # 1 leads 2 and 3, 3 leads 4; 5 and 6 lead each other; 7 leads itself; 8's manager is unknown.
    staff = [(1, "a", None), (2, "b", 1), (3, "c", 1), (4, "d", 3), (5, "e", 6), (6, "f", 5), (7, "g", 7), (8, "h", 99)]
    results = [(1, "2025-01", 5), (2, "2025-02", 10), (2, "2024-02", 1000), (4, "2025-03", -3), (4, "2025-04", None), (5, "2025-01", 7)]
    found = team_revenue(
        spark.createDataFrame([(s, p, r and Decimal(r)) for s, p, r in results], "staff_id bigint, period string, revenue decimal(14,2)"),
        spark.createDataFrame(staff, "staff_id bigint, full_name string, manager_id bigint"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "a", 2, 3, 2, 5, 7), (3, "c", 1, 1, 1, 0, -3), (5, "e", 1, 1, 1, 7, 0), (6, "f", 1, 1, 1, 0, 7),
    ]


def file(role, path):
    return {"type": role, "connectionType": "fileSystem", "filePath": path, "fileType": "parquet"}
