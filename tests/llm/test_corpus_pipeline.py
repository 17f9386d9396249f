import re

import corpus_pipeline
from sluice.llm.common import stored


def luhn(number):
    digits = [int(d) for d in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_stages_keep_clean_documents(spark, sf01):
    source = spark.read.parquet(f"{sf01}/documents.parquet")
    docs, sizes = source, [source.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf01), "pipeline-test")
        assert docs.columns == source.columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > 0.85 * sizes[0]
    assert sizes[1] > sizes[2] > sizes[3] == sizes[4]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(set(texts.values())) == len(texts) == sizes[-1]
    before = {(r.doc_id, m) for r in source.collect() for m in re.findall(r"[\w.]+@[\w.]+\w|\b\d{16}\b", r.text)}
    # A number whose check digit is wrong is no card number and stays.
    others = {(doc_id, m) for doc_id, m in before if m.isdigit() and not luhn(m)}
    private = {m for _, m in before - others}
    assert any(m.isdigit() for m in private) and not any(m in t for t in texts.values() for m in private)
    others = [(doc_id, m) for doc_id, m in others if doc_id in texts]
    assert others and all(m in texts[doc_id] for doc_id, m in others)


def test_odd_rows_pass_through_all_stages(spark, odd, sf01):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0
    rows = [(None, None, None, None, None), (None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "word " * 9_000, None, "a", None)]
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{sf01}/documents.parquet").schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf01), "pipeline-test")
    assert sorted(r.doc_id for r in docs.collect()) == [1, 2]
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf01).count() == 0
