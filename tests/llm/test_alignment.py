import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sluice.llm.alignment import align_tokenizers

SCHEMA = "doc_id bigint, text string, n_a string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def byte_table():
    """The characters that spell bytes in byte-level vocabularies."""
    table, extra = {}, 0
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            table[chr(b)] = b
        else:
            table[chr(256 + extra)] = b
            extra += 1
    return table


def expected(rows, files):
    """Every text encoded whole, and every pair of tokens of a group counted."""
    a = Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=files[1])
    table, texts = byte_table(), []
    for doc_id, text in rows:
        groups, spaced = [], " " + (text or "")
        ea = a.encode(spaced, add_special_tokens=False)
        ta = [(i, bytes(table[c] for c in t)) for i, t in zip(ea.ids, ea.tokens)]
        tb = []
        for i in b.encode(text or ""):
            p = b.id_to_piece(i)
            tb.append((i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()))
        if not text or not b"".join(x for _, x in ta) == b"".join(x for _, x in tb) == spaced.encode():
            texts.append((doc_id, 0, 0, [], ""))
            continue
        ends = [set(), set()]
        for side, tokens in enumerate((ta, tb)):
            at = 0
            for _, x in tokens:
                at += len(x)
                ends[side].add(at)
        common = ends[0] & ends[1]
        for side, tokens in enumerate((ta, tb)):
            at, group = 0, 0
            for i, x in tokens:
                if side == 0 and len(groups) == group:
                    groups.append(([], []))
                groups[group][side].append(i)
                at += len(x)
                group += at in common
        spelt = ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups)
        texts.append((doc_id, len(ta), len(tb), groups, hashlib.sha256(spelt.encode()).hexdigest()))
    counts, most = Counter(), defaultdict(int)
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for _, _, _, groups, _ in texts]
    for found in links:
        counts.update(found.keys())
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return sorted(
        (
            (d, na, nb, len(groups), sum(found.values()), sum(n for p, n in found.items() if counts[p] == most[p[0]]),
             sum(n * counts[p] for p, n in found.items()), sha)
            for (d, na, nb, groups, sha), found in zip(texts, links)
        ),
        key=repr,
    ), counts


TEXTS = [
    "The quick brown fox jumps over the lazy dog, isn't it?",
    "the the the antidisestablishmentarianism of  two  spaces and   three ",
    " leading", "trailing ", "  ", " ", "\n", "\t tab \n\n  indented\n line", "a▁b marked", "a ▁", "x \xa0 y　 z  w",
    "Größe über 5 Straßen; цена 100 рублей, 你好世界。 これは テスト", "<|endoftext|> <s> </s> is plain text", "<0x41> \x00 \x7f",
    "hahahahahahahahahahahahahaha" * 40, "=" * 999, "🙂🙃 👩‍👩‍👧", "", None, "The quick brown fox", "The quick brown fox",
]


def test_equals_whole_text_encoding(spark, files, sf01):
    rows = list(enumerate(TEXTS)) + [(None, "no id")]
    rows += [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect() if r.doc_id % 5 == 0]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], SCHEMA).repartition(3)
    result, pairs = align_tokenizers(docs, *files)
    want, counts = expected(rows, files)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert result.columns == names
    assert sorted((tuple(r) for r in result.collect()), key=repr) == want
    assert {(r.a, r.b): r.n_texts for r in pairs.collect()} == dict(counts)


def test_empty_table(spark, files):
    result, pairs = align_tokenizers(spark.createDataFrame([], SCHEMA), *files)
    assert result.count() == 0 and pairs.count() == 0
