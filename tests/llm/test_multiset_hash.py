import random

import pytest
from pyspark.sql import functions as F

from sluice.llm import multiset_hash as mh


def sums_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.s for r in df.select("i", mh.fingerprint(F.col("text")).alias("s")).orderBy("i").collect()]


def test_order_of_paragraphs_does_not_matter(spark):
    a, b, c, d, e, f = sums_of(spark, ["x y\nz\nz", "z\nx y\nz", "x y\nz", "", None, "\n"])
    assert a == b != c and d == e == [0] * (mh.EXACT + mh.SHARED) != f


def test_lines_are_inserted_and_deleted(spark):
    rng = random.Random(1)
    lines = [f"line {rng.random()}" for _ in range(300)]
    whole, most, few = "\n".join(lines), "\n".join(lines[7:]), "\n".join(lines[:7])
    df = spark.createDataFrame([(whole, most, few)], "whole string, most string, few string")
    f = {c: mh.fingerprint(F.col(c)) for c in df.columns}
    r = df.select(
        (mh.inserted(f["most"], f["few"]) == f["whole"]).alias("put"), (mh.deleted(f["whole"], f["few"]) == f["most"]).alias("taken"),
        mh.as_hex(f["whole"]).alias("hex"),
    ).first()
    assert r.put and r.taken and len(r.hex) == 8 * 8 + 256 * 4


@pytest.mark.parametrize("neighbours", [2000, 3])
def test_edits_match_plain_python(spark, monkeypatch, neighbours):
    monkeypatch.setattr(mh, "NEIGHBOURS", neighbours)
    rng = random.Random(4)
    ids = rng.sample(range(-500, 5000), 60)
    texts = ["\n".join(f"é{rng.random()}" for _ in range(rng.randint(1, 20))) for _ in ids]
    texts[3], texts[5], texts[7] = None, "", "🙂" * 7
    df = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id bigint, text string, next string").repartition(5)
    got = {r.doc_id: r for r in mh.compare_with_edits(df).collect()}
    assert len(got) == len(ids)
    order = sorted(zip(ids, (t or "" for t in texts)), reverse=True)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        assert got[i].edited == text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
    long = [r for r in got.values() if r.n_chars > 200]
    assert sum(r.near_edited for r in long) > 0.25 * len(long) and all(r.near_next == 0 for r in long)


def test_half_a_text_is_recognized_at_any_length(spark):
    # Made-up words, in one line or in many, and a script without spaces.
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    shapes = [(1, 12), (1, 200), (1, 5_000), (3, 10), (400, 8), (3_000, 6)]
    texts = ["\n".join(" ".join(word() for _ in range(n)) for _ in range(lines)) for lines, n in shapes for _ in range(4)]
    texts += ["".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(n)) for n in (40, 3_000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = mh.compare_with_edits(df).collect()
    # A third of all word pairs of both texts are in both.
    assert all(0.05 < r.near_edited < 0.7 for r in got), [(r.doc_id, r.near_edited) for r in got]
    assert 0.2 < sum(r.near_edited for r in got) / len(got) < 0.45 and all(r.near_next < 0.05 for r in got)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (1, "c")], "doc_id bigint, text string")
    assert sorted(r.edited for r in mh.compare_with_edits(df).collect()) == ["a", "b", "c", "c"]
    one = mh.compare_with_edits(df.filter("text = 'a'")).first()
    assert (one.near_edited, one.near_next) == (1.0, 1.0)
    assert mh.compare_with_edits(df.limit(0)).count() == 0


def test_ranges_hold_equal_numbers_of_rows(spark, monkeypatch):
    monkeypatch.setattr(mh, "NEIGHBOURS", 100)
    ids = [*range(6_000), 10**15, -(10**12), None]
    df = spark.createDataFrame([(i,) for i in ids], "doc_id bigint").repartition(4)
    found = df.select("doc_id", mh._ranges(df, "doc_id").alias("part")).orderBy("doc_id").collect()
    parts = [r.part for r in found]
    assert parts == sorted(parts) and parts.count(-1) == 1
    assert max(map(parts.count, set(parts))) <= 200
