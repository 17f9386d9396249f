import hashlib
import random
from collections import defaultdict

from sluice.llm import prefix_trie
from sluice.llm.prefix_trie import build_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def expected(turns, conversations=()):
    """Every prefix of every conversation in a dictionary, and every tree walked."""
    convs = defaultdict(list, {c: [] for c in conversations})
    for c, turn, role, text in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    nodes = defaultdict(list)
    for c, said in convs.items():
        said = [(r, t) for *_, r, t in sorted(said)]
        for d in range(len(said) + 1):
            nodes[tuple(said[:d])].append((c, d == len(said)))
    children = defaultdict(list)
    for key in nodes:
        if key:
            children[key[:-1]].append(key)
    below = {}
    for key in sorted(nodes, key=len, reverse=True):
        saved = (len(nodes[key]) - 1) * len(key[-1][1]) if key else 0
        leaves = [below[k] for k in children[key]]
        below[key] = (sum(x for x, _ in leaves) or 1, saved + sum(x for _, x in leaves))
    least = lambda key: min(c for c, _ in nodes[key])
    return sorted(
        (
            least(key), len(key), least(key[:-1]) if key else None, len(members), len(children[key]), *below[key],
            hashlib.sha256(",".join(str(c) for c, ends in sorted(members) if ends).encode()).hexdigest(),
        )
        for key, members in nodes.items()
    )


def check(spark, turns, conversations=()):
    table = spark.createDataFrame([(*t, "x") for t in turns], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint") if conversations else None
    assert sorted(tuple(r) for r in build_trie(table, ids).collect()) == expected(turns, conversations)


def random_turns(seed, many=300, words=3, longest=9):
    """Made-up turns of few words, so that most beginnings are shared."""
    draw = random.Random(seed)
    ids = draw.sample(range(-500, 5000), many)
    return [(c, i, draw.choice("ua"), f"turn {draw.randrange(words)}" * draw.randrange(3)) for c in ids for i in range(draw.randrange(1, longest))]


def test_equals_brute_force(spark):
    check(spark, random_turns(1), conversations=[7, 7000, 7001])
    check(spark, random_turns(2, words=40))


def test_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MOST_COUNTERS", 2**15)
    check(spark, random_turns(3, many=900, words=60, longest=40))


def test_one_long_conversation_told_twice(spark):
    long = [(c, i, "user", f"made-up line {i % 7}") for c in (1, 2) for i in range(3000)]
    check(spark, long + [(2, 5000, "user", "one more"), (3, 0, "user", "made-up line 0")])


def test_odd_rows(spark):
    turns = [(1, None, None, None), (1, 0, "user", "hi"), (2, 0, "", ""), (2, 1, "user", "hi"), (None, 0, "user", "lost"),
             (3, 0, "user", "hi"), (3, 0, "user", "hi"), (4, 0, "user", "hi")]
    check(spark, turns, conversations=[9])
    assert build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
