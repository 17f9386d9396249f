"""Byte-pair encoding over fragments cut at forced boundaries.

A merge can only join two bytes if some vocabulary token holds them side by
side. In vocabularies built after splitting at white space, no token holds a
white-space byte behind the end of a word, so the encoding of a text always
breaks there. Texts are cut at these places and the fragments, mostly single
words that recur, are encoded once each and joined again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from .common import col, text_of

SPACE = " \t\n\r\x0b\x0c"
#: Latin letters that no normal form or letter class treats specially.
LETTER = "A-Za-zÀ-ÖØ-Þß-öø-ÿ"

#: Encoded fragments that a worker remembers, by their characters and a share for each entry.
REMEMBERED_CHARS = 40_000_000
ENTRY_CHARS = 100
#: Bytes of text whose fragments are held at a time.
PORTION_BYTES = 2_000_000


def forced_boundaries(tokenizer: Tokenizer) -> bool:
    """Whether no token of the vocabulary has white space behind another
    character, or an ASCII character that is no letter behind a letter."""
    spelt_out = ByteLevel().decode
    suffix = tokenizer.model.end_of_word_suffix or ""
    inside = re.compile(rf"\S[{SPACE}]|[{LETTER}](?![{LETTER}])[\x00-\x7f]").search
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return not any(inside(spelt_out([t.removesuffix(suffix)])) for t in tokenizer.get_vocab() if t not in special)


def word_encoder(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The same merges for single words, in a library that is quick at short strings.

    Vocabularies that mark the end of words get a NUL character for that mark.
    """
    # Vocabulary entries spell printable Latin-1 bytes as themselves, the others from code point 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    suffix = tokenizer.model.end_of_word_suffix
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {}
    for token, rank in tokenizer.get_vocab().items():
        if token not in special:
            ends = suffix and token.endswith(suffix)
            ranks[bytes(byte_of[c] for c in (token.removesuffix(suffix) if ends else token)) + b"\0" * bool(ends)] = rank
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


class FragmentEncoder:
    """Encodes texts exactly as ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.is_word = lambda fragment: None
        drops_space = not self.tokenizer.encode(SPACE, add_special_tokens=False).ids
        # A word ends for certain where an ASCII character follows that is no letter.
        word, other = rf"[{LETTER}]++(?![^\x00-\x7f])", f"[^{SPACE}]+"
        if not forced_boundaries(self.tokenizer):
            self.cut = lambda text: [text]
            return
        self.word_end = "\0" if self.tokenizer.model.end_of_word_suffix else ""
        self.word_ids = word_encoder(self.tokenizer).encode_ordinary
        self.is_word = re.compile(f"{'' if drops_space else ' ?'}[{LETTER}]+").fullmatch
        if drops_space:
            words = re.compile(f"{word}|{other}").findall
            folds = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
            # Lower case of a sigma depends on what follows, and special tokens keep their case.
            self.cut = lambda text: words(text.lower() if folds and "\u03a3" not in text and "<|" not in text else text)
            if not folds:
                return
            self.is_word = re.compile(f"[{LETTER.replace('A-Z', '').replace('À-ÖØ-Þ', '')}]+").fullmatch
        else:
            # Rarer white space may belong to the run that follows it, so it is no left side of a cut.
            other_space = re.compile(rf"[^\S{SPACE}]").search
            plain = re.compile(f"[{SPACE}]*(?:{word}|{other})|[{SPACE}]+").findall
            careful = re.compile(rf"(?<=\S)(?=[{SPACE}])").split
            self.cut = lambda text: careful(text) if other_space(text) else plain(text)

    def _learn(self, fragments: set[str]) -> None:
        new = [f for f in fragments if f not in self.known]
        size = sum(map(len, new)) + ENTRY_CHARS * len(new)
        if self.held + size > REMEMBERED_CHARS:
            self.known.clear()
            new, self.held = list(fragments), 0
            size = sum(map(len, new)) + ENTRY_CHARS * len(new)
        self.held += size
        rest = []
        for f in new:
            if self.is_word(f):
                self.known[f] = array("I", self.word_ids(f + self.word_end)).tobytes()
            else:
                rest.append(f)
        for f, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[f] = array("I", e.ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """For each text its ids, as little-endian unsigned 32-bit numbers; null reads as empty."""
        cut = [self.cut(t) if t else [] for t in texts]
        self._learn(set().union(*cut))
        get = self.known.__getitem__
        return [b"".join(map(get, fragments)) for fragments in cut]


def portions(batches: Iterator[pa.RecordBatch], text: str, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of rows with about ``size`` bytes of text, so that little is held at a time."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy())
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> FragmentEncoder:
    """One encoder for each worker process and vocabulary."""
    return FragmentEncoder(tokenizer_json)


@lru_cache(maxsize=2)
def decoder(tokenizer_json: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, read where the job is started and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _as_lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_udf(tokenizer_json: str) -> Callable[[Column], Column]:
    """A function from a text column to its token ids, ``array<int>``.

    Null and empty texts give an empty array.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = portions([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
        found = [_as_lists(encoder(tokenizer_json).encode(part.column(0).to_pylist())) for part in parts]
        return pa.concat_arrays(found) if found else _as_lists([])

    return encode


def decode_udf(tokenizer_json: str) -> Callable[[Column], Column]:
    """A function from token ids back to text, special tokens included. Null gives the empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        back = decoder(tokenizer_json).decode
        return pa.array([back(x.as_py() or [], skip_special_tokens=False) for x in ids], pa.string())

    return decode


def round_trip(docs: DataFrame, tokenizer_json: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, the token ``ids`` of each text and the text ``decoded`` from them.

    Null and empty texts have no ids and decode to the empty text. Repeated
    rows each get their row; other columns are not returned.
    """
    rows = docs.select(col(doc_id).alias("doc_id"), text_of(text).alias("text"))

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_json)
        back = known.tokenizer.decode
        for part in portions(batches, "text"):
            ids = known.encode(part.column("text").to_pylist())
            decoded = [back(memoryview(x).cast("I").tolist(), skip_special_tokens=False) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), _as_lists(ids), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(there_and_back, f"doc_id {kind}, ids array<int>, decoded string")
