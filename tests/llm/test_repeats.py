import random
import re

import numpy as np

from sluice.llm import recompression
from sluice.llm.repeats import remove_repeats

SCHEMA = "doc_id bigint, text string, n_words string, lang string"


def expected(rows, length):
    """Every window of every document, looked up in all documents of smaller id."""
    last = 2**63
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ids = [last if d is None else d for d, _ in rows]
    first = {}
    for d, w in zip(ids, words):
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            first[key] = min(d, first.get(key, last))
    found = []
    for (doc_id, _), d, w in zip(rows, ids, words):
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < d:
                gone |= set(range(i, i + length))
        found.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(found, key=repr)


def check(spark, rows, length):
    docs = spark.createDataFrame([(d, t, "x", "en") for d, t in rows], SCHEMA).repartition(5)
    result = remove_repeats(docs, length)
    assert result.columns == ["doc_id", "text", "lang", "n_words", "n_removed"]
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in result.collect()), key=repr)
    assert got == expected(rows, length)
    return got


def random_documents(seed, vocabulary, length):
    """Texts of random words in which passages of many lengths, runs and periodic stretches recur."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(vocabulary)}"
    shared = [[word() for _ in range(draw.randrange(length // 2, 4 * length))] for _ in range(12)]
    shared += [["a"] * 5 * length, ["a", "b"] * 3 * length, ["a", "b", "c"] * length]
    rows = []
    for d in draw.sample(range(-50, 1000), 80):
        parts = []
        for _ in range(draw.randrange(4)):
            passage = draw.choice(shared)
            start = draw.randrange(len(passage))
            parts += [word() for _ in range(draw.randrange(length))] + passage[start:] if draw.random() < 0.5 else passage
        rows.append((d, draw.choice([" ", "\n", " \t "]).join(parts)))
    return rows


def test_equals_brute_force(spark):
    for seed, (vocabulary, length) in enumerate([(2000, 50), (3, 50), (40, 12)]):
        got = check(spark, random_documents(seed, vocabulary, length), length)
        assert any(r[2] for r in got)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(3, long), (3, long), (1, None), (2, ""), (None, long), (None, long), (7, long + " x y"), (8, " \x0b "), (9, "short")]
    got = check(spark, rows, 50)
    assert sum(r[2] > 0 for r in got) == 3
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_windows_have_equal_anchors():
    draw = np.random.default_rng(5)
    for _ in range(200):
        names = draw.integers(1, 2**63, draw.integers(1, 40)).astype(np.uint64)
        core, seen = draw.choice(names, 50), set()
        for _ in range(3):
            before = draw.choice(names, draw.integers(0, 60))
            words = np.concatenate([before, core, draw.choice(names, draw.integers(0, 60))])
            found = recompression.phrases(words, np.array([len(words)]))
            at = recompression.anchors(found, np.array([len(before)]), 50)[0]
            seen.add(at >= 0 and (int(found.names[at]), int(found.low[at]) - len(before)))
        assert len(seen) == 1
