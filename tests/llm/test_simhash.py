import random
import re

import numpy as np
import pytest
import xxhash

from sluice.llm import graph, simhash


def plain_simhash(text, words=4):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, max_bits):
    found = {}
    for i in range(len(ids)):
        if i not in found:
            group, todo = {i}, [i]
            while todo:
                a = todo.pop()
                new = {b for b in range(len(ids)) if b not in group and (prints[a] ^ prints[b]).bit_count() <= max_bits}
                group |= new
                todo += new
            known = [ids[g] for g in group if ids[g] is not None]
            found |= {g: min(known, default=None) for g in group}
    return [found[i] for i in range(len(ids))]


def corpus(seed=1):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(120)]
    for t in texts[:40]:
        words = t.split()
        for _ in range(3):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts + ["", None, " \n ", "Ünï ÇODE Word", "A b\x0bc d e", "a B c D e", "one", "long " * 30_000, texts[0], texts[0]]


def test_documents_match_brute_force(spark):
    texts = corpus()
    ids = [*range(100, 100 + len(texts) - 1), None]
    df = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id bigint, text string, print string").repartition(6)
    prints = [plain_simhash(t or "") for t in texts]
    want = sorted(zip(map(str, ids), (f"{p:016x}" for p in prints), plain_components(ids, prints, 4)))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()) == want
    left = simhash.drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({w[2] for w in want})
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_repeated_rows_leave_one(spark):
    df = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(None, "other words in here now")] * 2, "doc_id bigint, text string")
    assert sorted(map(str, (r.doc_id for r in simhash.drop_near_duplicates(df).collect()))) == ["1", "None"]


@pytest.mark.parametrize("block", [4096, 16])
def test_crowded_buckets_lose_no_component(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BUCKET_BLOCK", block)
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(6):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    prints = sorted(prints)
    rows = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    edges = simhash.near_prints(spark.createDataFrame(rows, "print bigint"), 4)
    roots = {r.node: r.root for r in graph.connected_components(edges).collect()}
    signed = [r[0] for r in rows]
    assert [roots.get(p, p) for p in signed] == plain_components(signed, prints, 4)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) if i % 2 else (i + 1, i) for i in range(200)] + [(500, 501), (7, 7)]
    found = graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 201)} | {501: 500}
    assert graph.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
