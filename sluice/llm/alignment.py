"""Tokens of two tokenizers aligned over the same bytes.

Two vocabularies cut a text at different places. Where both end a token, the
text falls into groups, and the tokens of a group correspond to each other.
How often two ids do so over a whole corpus tells which tokens can stand for
each other when a model moves to another tokenizer.

The work is columnar: texts are cut at spaces, where both vocabularies end a
token for certain, and each distinct piece of a portion is aligned once, with
Arrow's list kernels, running sums of token lengths, and hash joins on where
tokens end. Texts then gather the results of their pieces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .bpe import portions
from .common import col, looked_up, stored, text_of, without

#: All white space of Unicode, as inside a character class.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stands for a space in piece vocabularies.
MARK = "\u2581"
#: Bytes of text aligned at a time.
PORTION_BYTES = 1_000_000
#: What a worker remembers of words that it has aligned.
REMEMBERED_BYTES = 30_000_000
#: Words encoded at a time; a tokenizer's own result is many times as large as the ids.
ENCODED_WORDS = 5_000
#: Pairs of ids whose counts are sent to all tasks; rarer ones are joined.
FREQUENT_PAIRS = 500_000


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer that marks spaces (B)."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        entries = {i: t for t, i in self.a.get_vocab().items()}
        self.a_bytes = pa.array([bytes(byte_of.get(c, 0) for c in entries.get(i, "")) for i in range(max(entries) + 1)], pa.binary())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the piece vocabulary joins a word to the space behind it")
        self.b_bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)], pa.binary()
        )
        self.space = [self.b.piece_to_id(MARK)]

    def encode(self, words: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of a space and each word. Words that do not keep their bytes in both get none."""
        spaced = [" " + w for w in words]
        slices = (spaced[i : i + ENCODED_WORDS] for i in range(0, len(spaced), ENCODED_WORDS))
        a = _lists([e.ids for some in slices for e in self.a.encode_batch_fast(some, add_special_tokens=False)])
        b = _lists([ids if w else self.space for w, ids in zip(words, self.b.encode(words, num_threads=1))])
        same = pa.array([True] * len(words))
        for ids, known in ((a, self.a_bytes), (b, self.b_bytes)):
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, known.take(ids.values)), b"")
            same = pc.and_(same, pc.equal(joined, pa.array(spaced).cast(pa.binary())))
        return tuple(_emptied(ids, same) for ids in (a, b))


@lru_cache(maxsize=2)
def tokenizer_pair(byte_level_json: str, piece_model: bytes) -> TokenizerPair:
    """One pair for each worker process."""
    return TokenizerPair(byte_level_json, piece_model)


def _lists(ids: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(ids), np.int64, ends[-1])))


def _emptied(lists: pa.ListArray, keep: pa.Array) -> pa.ListArray:
    """``lists`` with those empty that are not kept."""
    parent = pc.list_parent_indices(lists)
    return _grouped(lists.values.filter(keep.take(parent)), parent.filter(keep.take(parent)).to_numpy(), len(lists))


def _grouped(values: pa.Array, group: np.ndarray, groups: int) -> pa.ListArray:
    """Lists of the values of each group; ``group`` is in order."""
    ends = np.append(0, np.cumsum(np.bincount(group, minlength=groups))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


def cut_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts without the space before each, and the text of each piece.

    A space behind other white space is no cut, since it may belong to one token with it.
    """
    odd = pc.match_substring_regex(texts, "[" + re.sub(r"[^\x00-\x7f]", lambda m: f"\\x{{{ord(m[0]):x}}}", WHITE) + "] ")
    # A space at the start follows the one that is put before the text.
    odd = pc.or_(odd, pc.starts_with(texts, " ")).to_numpy(zero_copy_only=False)
    plain = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
    careful = re.compile(f"(?<=[^{WHITE}]) ").split
    rest = pa.array([careful(t) for t in texts.filter(pa.array(odd)).to_pylist()], pa.list_(pa.string()))
    place = np.where(odd, np.cumsum(odd) - 1 + len(plain), np.cumsum(~odd) - 1)
    pieces = pa.concat_arrays([plain, rest]).take(pa.array(place))
    return pc.list_flatten(pieces), pc.list_parent_indices(pieces).to_numpy()


def align_words(a: pa.ListArray, b: pa.ListArray, pair: TokenizerPair) -> dict[str, pa.Array]:
    """For each word: tokens of A and B, groups, links, its groups as text, and its linked ids with their number."""
    sides = []
    for ids, known in ((a, pair.a_bytes), (b, pair.b_bytes)):
        flat, word = pc.list_flatten(ids), pc.list_parent_indices(ids)
        ends = pc.cumulative_sum(pc.binary_length(known.take(flat)).cast(pa.int64()))
        before = np.append(0, ends.to_numpy())[ids.offsets.to_numpy()[:-1]]
        end = pc.subtract(ends, pa.array(before).take(word))
        sides.append(pa.table({"word": word, "end": end, "id": flat, "at": np.arange(len(flat))}))
    both = sides[0].join(sides[1].drop(["id"]), ["word", "end"], join_type="inner", right_suffix="_b")
    groups, of_side, spelt = len(both), [], []
    for side, at in zip(sides, ("at", "at_b")):
        last = np.zeros(len(side), np.int64)
        last[both[at].to_numpy()] = 1
        group = np.cumsum(last) - last
        ids = side["id"].combine_chunks()
        spelt.append(pc.binary_join(_grouped(ids.cast(pa.string()), group, groups), ","))
        # Repeated ids of a group are counted before the two sides meet.
        of_side.append(pa.table({"group": group, "id": ids}).group_by(["group", "id"]).aggregate([([], "count_all")]))
        if at == "at":
            word_of_group = side["word"].to_numpy()[last.astype(bool)]
    met = of_side[0].join(of_side[1], "group", join_type="inner", right_suffix="_b")
    links = (
        pa.table(
            {
                "word": word_of_group[met["group"].to_numpy()],
                "pair": met["id"].to_numpy() << 32 | met["id_b"].to_numpy(),
                "times": met["count_all"].to_numpy() * met["count_all_b"].to_numpy(),
            }
        )
        .group_by(["word", "pair"])
        .aggregate([("times", "sum")])
        .sort_by("word")
    )
    n, word = len(a), links["word"].to_numpy()
    return {
        "n_a": pc.list_value_length(a),
        "n_b": pc.list_value_length(b),
        "n_groups": pa.array(np.bincount(word_of_group, minlength=n)),
        "pairs": _grouped(links["pair"].combine_chunks(), word, n),
        "times": _grouped(links["times_sum"].combine_chunks(), word, n),
        "groups": pc.binary_join(_grouped(pc.binary_join_element_wise(*spelt, "|"), word_of_group, n), ";"),
    }


class AlignedWords:
    """Aligns words and remembers them, since most recur."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.forget()

    def forget(self) -> None:
        self.words, self.found = pa.array([], pa.string()), None

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct ``words`` stands in ``found``."""
        if self.found and sum(x.nbytes for x in self.found.values()) > REMEMBERED_BYTES:
            self.forget()
        new = words.filter(pc.is_null(pc.index_in(words, self.words)))
        if len(new):
            found = align_words(*self.pair.encode(new.to_pylist()), self.pair)
            self.found = {k: pa.concat_arrays([self.found[k], x]) for k, x in found.items()} if self.found else found
            self.words = pa.concat_arrays([self.words, new])
        return pc.index_in(words, self.words).to_numpy()


def align_texts(texts: pa.Array, aligned: AlignedWords) -> dict[str, pa.Array]:
    """For each text what ``align_words`` gives for a word, with the groups hashed."""
    pieces, text = cut_at_spaces(texts)
    known = pieces.dictionary_encode()
    word, n = aligned.look_up(known.dictionary)[known.indices.to_numpy()], len(texts)
    words = aligned.found
    whole = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    whole[text[words["n_a"].to_numpy()[word] == 0]] = False
    word, text = word[whole[text]], text[whole[text]]
    ends = np.append(0, np.cumsum(np.bincount(text, minlength=n)))
    sums = {}
    for name in ("n_a", "n_b", "n_groups"):
        so_far = np.append(0, np.cumsum(words[name].to_numpy()[word], dtype=np.int64))
        sums[name] = pa.array(so_far[ends[1:]] - so_far[ends[:-1]])
    spelt = pc.binary_join(_grouped(words["groups"].take(pa.array(word)), text, n), ";")
    uses = pa.table({"text": text, "word": word}).group_by(["text", "word"]).aggregate([([], "count_all")])
    pairs, times = (words[k].take(uses["word"].combine_chunks()) for k in ("pairs", "times"))
    use = pc.list_parent_indices(pairs)
    links = (
        pa.table(
            {
                "text": uses["text"].combine_chunks().take(use),
                "pair": pc.list_flatten(pairs),
                "times": pc.multiply(pc.list_flatten(times), uses["count_all"].combine_chunks().take(use)),
            }
        )
        .group_by(["text", "pair"])
        .aggregate([("times", "sum")])
        .sort_by("text")
    )
    of_text = links["text"].to_numpy()
    return sums | {
        "groups_sha256": pa.array([hashlib.sha256(s.as_buffer()).hexdigest() if w else "" for s, w in zip(spelt, whole)]),
        "pairs": _grouped(links["pair"].combine_chunks(), of_text, n),
        "times": _grouped(links["times_sum"].combine_chunks(), of_text, n),
    }


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch hold each pair. A text lists a pair once."""
    for batch in batches:
        found = pa.table({"pair": pc.list_flatten(batch.column("pairs"))}).group_by("pair").aggregate([([], "count_all")])
        yield from found.rename_columns(["pair", "n"]).to_batches()


def align_tokenizers(
    docs: DataFrame, byte_level_json: str, piece_model: bytes, text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizations of a space and each text.

    The first result has all columns but ``text`` and adds ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links`` (pairs of tokens that share a group),
    ``n_best`` (links whose ids are linked in as many texts as any pair of that
    A id), ``count_sum`` (over links, the texts that link their ids) and
    ``groups_sha256``, replacing existing columns of these names. The second
    result has one row for each linked pair: ``a``, ``b``, ``n_texts``, ``best``.

    Null and empty texts, and texts whose bytes a tokenizer does not keep, have
    no tokens: zeros and an empty hash. Repeated rows count as texts of their
    own. An empty table gives no rows.
    """
    added = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    docs = without(docs, *added)
    names = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*(col(c) for c in names), F.lit(0)).alias("row"), text_of(text).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = AlignedWords(tokenizer_pair(byte_level_json, piece_model))
        for part in portions(batches, "text", PORTION_BYTES):
            found = align_texts(part.column("text"), aligned)
            yield pa.RecordBatch.from_arrays([part.column("row"), *found.values()], ["row", *found])
            pa.default_memory_pool().release_unused()

    kind = f"row {rows.schema['row'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint"
    aligned = rows.mapInArrow(align, f"{kind}, groups_sha256 string, pairs array<bigint>, times array<bigint>")
    aligned = stored(aligned.withColumn("nth", F.monotonically_increasing_id()), "aligned")

    counts = aligned.select("pairs").mapInArrow(_count_texts, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # one row for each entry of the vocabulary
    counts = stored(counts.join(most, "a").withColumn("best", F.col("n") == F.col("most")), "linked-pairs")

    links = aligned.select("nth", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    weighed = looked_up(links, counts.select("pair", "n", F.col("n").alias("n_texts"), "best"), ["pair"], frequent=FREQUENT_PAIRS)
    sums = weighed.groupBy("nth").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_texts")).alias("count_sum"),
    )
    result = aligned.drop("pairs", "times").join(sums, "nth", "left").select(
        *(F.col("row").getField(c).alias(c) for c in names),
        *(F.col(c) if c in ("n_a", "n_b", "n_groups", "groups_sha256") else F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in added),
    )
    return result, counts.select("a", F.col("pair").bitwiseAND(2**32 - 1).alias("b"), F.col("n").alias("n_texts"), "best")
