import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from sluice.llm import bpe, packing


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once_without_overlap(seed):
    rng = random.Random(seed)
    histogram = {rng.randint(1, 64): rng.randint(1, 300) for _ in range(30)} | {64: 5}
    rows = packing.plan_packs(histogram, 64)
    placed, sequences = defaultdict(list), defaultdict(list)
    for length, rank, count, sequence, offset in rows:
        placed[length] += range(rank, rank + count)
        for i in range(count):
            sequences[sequence + i].append((offset, length))
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(n)) for k, n in histogram.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert sorted(sequences) == list(range(len(sequences)))


def test_packed_documents_hold_every_id_once(spark):
    texts = ["some short words"] * 40 + ["word " * 300, None, "", "one", "x y z " * 100] + [f"text {i} " * (i % 17) for i in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(5)
    packed = packing.pack(df, bpe.read_tokenizer(vocabulary()), capacity=64).collect()
    whole = Tokenizer.from_file(vocabulary())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert len(r.ids) == r.length
    for i, text, _ in rows:
        ids = [x for r in sorted(by_doc[i], key=lambda r: r.start) for x in r.ids]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.doc_tokens == len(ids) for r in by_doc[i])
    for parts in by_sequence.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert sum(r.length for r in packed) / (64 * len(by_sequence)) > 0.9
    assert packing.pack(df.limit(0), bpe.read_tokenizer(vocabulary())).count() == 0
