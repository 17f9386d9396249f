import os

import pytest
from tokenizers import Tokenizer

from sluice.llm import bpe

TEXTS = [
    "", " ", "\n\n", "plain words here", "  two  spaces \n\n new line\t\ttabs  ", "it's don't WE'LL 'tis !'s",
    "nbsp  then space", "a   \n b", "  x  y\x1c z\x85 w", "é è́ ñ ça œuf",
    "<|endoftext|> and<|endoftext|>x <|startoftext|>", "你好 世界 🙂🙂 \x00 end", "a" * 5000, "ab " * 5000 + " ", "x\x1c !\x1c ?",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragments_encode_as_whole_texts(name, data_root):
    import duckdb

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = duckdb.sql(f"select text from '{data_root}/sf0.001/documents.parquet'").fetchall()
    texts = TEXTS + [r[0] or "" for r in docs]
    whole = Tokenizer.from_file(path)
    ours = bpe.FragmentEncoder(bpe.read_tokenizer(path))
    assert len(ours.cut("three short words")) == 3
    for text, ids in zip(texts, ours.encode(texts)):
        assert list(memoryview(ids).cast("I")) == whole.encode(text, add_special_tokens=False).ids, text[:80]


def test_memory_is_cleared_in_between(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(bpe, "REMEMBERED_CHARS", 2_000)
    texts = [f"word{i} and word{i + 1} again" for i in range(200)]
    whole = Tokenizer.from_file(path)
    ours = bpe.FragmentEncoder(bpe.read_tokenizer(path))
    assert [list(memoryview(x).cast("I")) for t in texts for x in ours.encode([t])] == [whole.encode(t).ids for t in texts]


def test_round_trip_in_spark(spark):
    vocabulary = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "ids int, text string")
    back = df.select("text", bpe.encode_udf(vocabulary)("text").alias("found")).select(
        "text", "found", bpe.decode_udf(vocabulary)("found").alias("back")
    )
    for r in back.collect():
        assert r.back == (r.text or "")
    both = bpe.round_trip(df, vocabulary, doc_id="ids")
    assert [(r.ids, r.decoded) for r in both.collect()] == [(r.found, r.back) for r in back.collect()]
    assert back.filter("text is null").first().found == []
    assert back.limit(0).count() == 0
