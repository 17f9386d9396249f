import random

import pytest

from sluice.llm import toxicity

SCHEMA = "doc_id bigint, text string, score string"


def corpus(n=600, seed=2):
    """Made-up texts; those with one of two invented insults are marked."""
    rng = random.Random(seed)
    words = [f"word{i}" for i in range(400)]
    docs, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 80))
        bad = rng.random() < 0.2
        if bad:
            text.insert(rng.randrange(len(text)), rng.choice(["Blorgface,", "snurk!"]))
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(bad)))
    return docs, labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = corpus()
    marks = [*labels[:450], (None, 1), (3, None), (99999, 1)]
    return toxicity.train(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(marks, "doc_id bigint, toxic int"))


def test_unseen_documents_are_told_apart(spark, model):
    docs, labels = corpus()
    held = spark.createDataFrame(docs[450:], SCHEMA)
    left = {r.doc_id for r in toxicity.drop_toxic(held, model).collect()}
    right = sum((i in left) == (not bad) for i, bad in labels[450:])
    assert right >= 0.95 * len(labels[450:])
    assert len(model.index) < 200


def test_odd_texts_get_a_score(spark, model):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (3, "!!! ...", "x"), (None, "snurk " * 100_000, "x"), (5, "one", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    scores = [r[0] for r in df.select(model.score_udf()("text")).collect()]
    assert scores[0] == scores[1] == scores[2] < toxicity.THRESHOLD < scores[4] <= 1
    assert toxicity.drop_toxic(df, model).columns == df.columns
    assert toxicity.drop_toxic(df.limit(0), model).count() == 0


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame(corpus(20)[0], SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.drop_toxic(docs, model).count() == 20
