import hashlib
from collections import defaultdict

import pytest

from sluice.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, kept string"


def expected(rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    key = lambda i: -1 if i is None else i
    return {t: (max(ids, key=key), len(ids)) for t, ids in groups.items()}


@pytest.mark.parametrize("copies", [3, 400])
def test_one_of_equal_texts_stays(spark, copies):
    rows = [(i, f"text {i % 50}", "x") for i in range(100)]
    rows += [(1000 + i, "the same again", None) for i in range(copies)]
    rows += [(None, "no id", "x"), (None, "no id", "x"), (7, None, "x"), (8, "", "x"), (9, " ", "x")]
    rows += [(5000, "twice", "x"), (5000, "twice", "x"), (5001, "long " * 50_000, "x")]
    marked = exact_dedup.mark_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    want = expected(rows)
    assert len(marked) == len(rows)
    for r in marked:
        assert (r.keep_id, r.group_size) == want[r.text or ""]
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    kept = [r for r in marked if r.kept]
    assert sorted(r.text or "" for r in kept) == sorted(want)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_repeated_row_of_a_frequent_text_stays_once(spark):
    rows = [(1, "hot", "x")] * 300 + [(0, "hot", "x")] * 300
    marked = exact_dedup.mark_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert [(r.doc_id, r.group_size) for r in marked.filter("kept").collect()] == [(1, 600)]


def test_drop_keeps_whole_rows(spark):
    rows = [(1, "a", "p"), (2, "a", "q"), (3, None, None)]
    left = exact_dedup.drop_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "kept"]
    assert sorted(map(tuple, left.collect())) == [(2, "a", "q"), (3, None, None)]


def test_empty_table(spark):
    assert exact_dedup.mark_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
