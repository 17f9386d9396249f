import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sluice.functions.storage import broadcast_meanwhile, shared_folder, shuffles_released, stored_meanwhile
from sluice.llm import suffix_tree as st

SCHEMA = "doc_id bigint, text string, score string"


def corpus(n=400, seed=6):
    """Made-up texts in two languages that share no words, with set phrases and words that occur once."""
    rng = random.Random(seed)
    languages = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou" for end in ends] for ends in (("na", "ra"), ("st", "cht"))]
    phrases = ["in the long run", "in the short term", "at the long table", "ni the long way"]
    texts = []
    for i in range(n):
        parts = [rng.choice(languages[i % 2]) if rng.random() < 0.8 else rng.choice(phrases) for _ in range(rng.randint(1, 40))]
        texts.append((i, " ".join([*parts, f"once{i}"]), "x"))
    return texts


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return (*re.findall(r"[^\x20\x09-\x0D]+", lower), "")


class Tree:
    """The same tree, grown from counts of all runs in memory."""

    def __init__(self, texts):
        self.n = Counter()
        for words in map(split, texts):
            self.n.update(words[i:j] for i in range(len(words)) for j in range(i + 1, min(len(words), i + 8) + 1))
        self.words = [run[0] for run in self.n if len(run) == 1]
        self.tokens = sum(self.n[w,] for w in self.words)
        after = defaultdict(dict)
        for run, n in self.n.items():
            after[run[:-1]][run[-1]] = n
        self.contexts = {}
        tried = [(w,) for w in self.words if self.n[w,] >= st.LEAST_SEEN]
        while tried:
            level = {}
            for context in tried:
                listed = {w: n for w, n in after[context].items() if n > 1}
                if listed and self.divergence(context, listed) >= st.DIVERGENCE:
                    level[context] = listed
            self.contexts |= level
            longer = [(*context, w) for context, listed in level.items() for w in listed]
            tried = [run for run in longer if self.n[run] >= st.LEAST_SEEN and run[1:] in level]

    def divergence(self, context, listed):
        seen = self.n[context]
        shorter = {w: self.p(context[1:], w) for w in listed}
        once = 1 - sum(listed.values()) / seen
        total = sum(n / seen * math.log(n / seen / shorter[w]) for w, n in listed.items())
        return total + (once * math.log(once / (1 - sum(shorter.values()))) if once > 1e-12 else 0)

    def p(self, before, word):
        while before and before not in self.contexts:
            before = before[1:]
        if not before:
            return (self.n[word,] + 0.1) / (self.tokens + 0.1 * (len(self.words) + 1))
        listed = self.contexts[before]
        left = self.n[before] - sum(listed.values()) + len(listed)
        return (listed.get(word, 0) + left * self.p(before[1:], word)) / (self.n[before] + len(listed))

    def score(self, text):
        words = split(text)
        return sum(math.log10(self.p(words[max(0, i - 7) : i], w)) for i, w in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    return st.train(spark.createDataFrame(corpus()[:300], SCHEMA))


@pytest.fixture(scope="module")
def tree():
    return Tree([r[1] for r in corpus()[:300]])


ODD = [(None, None, "x"), (7, "", "x"), (7, "", "x"), (8, "NEW Bana\x0bin THE long\trun", "x"), (9, "bana " * 50_000, "x"), (10, "Ä\u00a0once3 once3", "x")]


@pytest.mark.parametrize("places", [st.PLACES, 16])
def test_scores_match_a_tree_in_memory(spark, model, tree, monkeypatch, places):
    """Also where tasks hold only few frequent runs, so that most are joined."""
    monkeypatch.setattr(st, "PLACES", places)
    rows = corpus()[250:] + ODD
    got = st.score(spark.createDataFrame(rows, SCHEMA), model).collect()
    want = []
    for i, text, _ in rows:
        words = split(text)
        base = sum(math.log10(tree.p((), w)) for w in words)
        full = tree.score(text)
        want.append((str(i), len(words), sum((w,) in tree.n for w in words), tree.tokens, pytest.approx(base), pytest.approx(full)))
    key = lambda r: r[:2]
    assert sorted(((str(r.doc_id), *r[1:]) for r in got), key=key) == sorted(want, key=key)


def test_contexts_grow_past_one_token_and_share_one_whole(model, tree):
    assert max(map(len, tree.contexts)) >= 2 and model.longest >= 3
    for context in tree.contexts:
        assert sum(tree.p(context, w) for w in [*tree.words, "unknown"]) == pytest.approx(1, abs=1e-9)


def test_contexts_help_on_unseen_texts(spark, model):
    got = st.score(spark.createDataFrame(corpus()[300:], SCHEMA), model).collect()
    # Knowing the language halves the choice of words.
    assert sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got) > 0.2


def test_retained_contexts_stay_when_the_corpus_grows(tree):
    larger = Tree([r[1] for r in corpus()[:300]] * 10)
    assert set(tree.contexts) <= set(larger.contexts)


def test_empty_training_table(spark):
    docs = spark.createDataFrame([(1, "some text", "x")], SCHEMA)
    got = st.score(docs, st.train(docs.limit(0))).first()
    assert (got.n_tokens, got.n_known, got.train_tokens) == (3, 0, 0)
    assert got.base_score == got.score == pytest.approx(0)
    assert st.score(docs.limit(0), st.train(docs)).count() == 0


def test_equal_tokens_have_equal_hashes():
    texts = ["", " A b\x0bc\x1cd\x85 \u00c9\u00a0x \r\n", "a\x00 a " + "Long" * 1000, "long" * 1000 + " abcdefgh abcdefghi", "\t"]
    hashes, lengths = st.hashed(pa.array([t.encode() for t in texts]))
    words = [w for t in texts for w in split(t)]
    assert lengths.tolist() == [len(split(t)) for t in texts]
    assert len(set(words)) == len(set(hashes.tolist())) == len(set(zip(words, hashes.tolist())))


def test_only_runs_that_go_on_from_known_ones_are_looked_up():
    hashes, lengths = st.hashed(pa.array([b"a b c", b"b c"]))
    every, first = np.full(4096, 255, np.uint8), np.zeros(1 << 20, np.uint8)
    for name in hashes[1:3]:
        at = int(name) % (8 * len(first))
        first[at >> 3] |= 1 << (at & 7)
    assert [at.tolist() for at, _ in st.runs(hashes, lengths, [first, every, every])] == [[1, 2, 4, 5], [2, 5], []]


def test_shuffle_files_go_when_a_query_ends(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    with shuffles_released(spark):
        counts = spark.range(1000).groupBy("id").count()
        assert len(counts.collect()) == 1000
    assert shuffled() <= before


def test_tables_stored_meanwhile_go_with_their_block(spark):
    folder = shared_folder(spark).removeprefix("file:")
    mine = lambda: [name for name in os.listdir(folder) if name.startswith("numbers-")]
    with stored_meanwhile(spark.range(10), "numbers") as numbers:
        assert numbers.count() == 10 and len(mine()) == 1
    assert not mine()


def test_passages_are_what_longer_runs_cover(spark):
    hashes, _ = st.hashed(pa.array([b"a b c x y a b", b"b c"]))
    a, b, c = hashes[:3]
    marks = np.zeros(1 << 20, np.uint8)
    for name in (a, b, c):
        at = int(name) % (8 * len(marks))
        marks[at >> 3] |= 1 << (at & 7)
    texts = spark.createDataFrame([(b"a b c x y a b",), (b"b c",)], "text binary").coalesce(1)
    with broadcast_meanwhile(spark, ([marks], marks)) as held:
        found = [np.array(r.passage).view(np.uint64).tolist() for r in st.passages(texts, held).collect()]
    assert found == [[a, b, c], [a, b], [b, c]]


def test_portions_of_counts_make_up_the_whole(spark):
    texts = spark.createDataFrame([(r[1].encode(),) for r in corpus(50)], "text binary")
    every = np.full(4096, 255, np.uint8)
    rows = lambda held, *portion: [tuple(r) for r in st.count_runs(texts, held, *portion).select("context", "rest", "n").collect()]
    with broadcast_meanwhile(spark, ([every], every)) as held:
        whole, parts = rows(held), [rows(held, portion, 3) for portion in range(3)]
    assert sorted(sum(parts, [])) == sorted(whole)
    assert all(0 < len(part) < len(whole) / 2 for part in parts)
    rests = [{rest for _, rest, _ in part} for part in parts]
    assert sum(map(len, rests)) == len(set.union(*rests))
