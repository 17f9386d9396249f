"""Long passages that repeat across documents, found by recompression.

A window is a run of consecutive words of one document. Recompression (see
``recompression``) cuts equal passages into equal phrases, so every window has
an anchor, a phrase that all its copies share. Documents are compared step by
step, each step only where the one before left a question:

1. Neighbouring windows with one anchor make a passage. An anchor's words that
   stand in one document only settle all its windows: they are unique.
2. A passage that stands as a whole in an earlier document is a repeat as a
   whole. Of thousands of copies, all but the first end here.
3. Passages that share an anchor but differ as a whole, at the edges of a
   repeat, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import portions
from .common import col, looked_up, stored, text_of, without
from .recompression import Passages, anchors, phrases

#: Documents without an id come after all others.
LAST = 2**63 - 1


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and where each text's words end. White space is ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(text.filter(filled).to_numpy(), minlength=len(texts))
    return words.filter(filled), np.cumsum(counts)


def word_names(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word."""
    known = words.dictionary_encode()
    names = np.array([xxhash.xxh3_64_intdigest(w.as_buffer()) for w in known.dictionary], np.uint64)
    return names[known.indices.to_numpy()]


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _passages(length: int):
    """Rows of step 1: windows of each document grouped by their anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            words, ends = split_words(part.column("text"))
            names = word_names(words)
            begins = np.append(0, ends[:-1])
            windows = np.maximum(ends - begins - length + 1, 0)
            text = np.repeat(np.arange(len(ends)), windows)
            start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[text]
            if not len(start):
                continue
            found = phrases(names, ends)
            anchor = anchors(found, start, length)
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (anchor[1:] < 0) | (text[1:] != text[:-1]))
            first = np.flatnonzero(new)
            low, high, chosen = start[first], start[np.append(first[1:], len(start)) - 1] + length, anchor[first]
            hashes = Passages(names)
            # A window that decides no phrase, inside a long run of repeated words, is its own anchor.
            anchor_low, anchor_high = (np.where(chosen < 0, x, y[chosen]) for x, y in ((low, found.low), (high, found.high)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc").take(pa.array(text[first])),
                    part.column("content").take(pa.array(text[first])),
                    pa.array((low - begins[text[first]]).astype(np.int32)),
                    pa.array((high - begins[text[first]]).astype(np.int32)),
                    pa.array(_signed(hashes.hashes(0, anchor_low, anchor_high))),
                    pa.array(_signed(hashes.hashes(1, low, high))),
                ],
                ["doc", "content", "low", "high", "anchor", "passage"],
            )

    return find


def _windows(length: int):
    """Rows of step 3: each window of the passages that are still open."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            words, ends = split_words(part.column("text"))
            begins = np.append(0, ends[:-1])
            spans = part.column("spans")
            text = pc.list_parent_indices(spans).to_numpy()
            low, high = (pc.list_flatten(spans).field(k).to_numpy() for k in (0, 1))
            many = high - low - length + 1
            text, low, nth = np.repeat(text, many), np.repeat(low, many), np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            start = (low + nth) + begins[text]
            hashes = Passages(word_names(words))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc").take(pa.array(text)),
                    part.column("content").take(pa.array(text)),
                    pa.array((low + nth).astype(np.int32)),
                    *(pa.array(_signed(hashes.hashes(k, start, start + length))) for k in (0, 1)),
                ],
                ["doc", "content", "low", "h1", "h2"],
            )

    return find


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words inside its ``spans``."""
    for part in portions(batches, "text"):
        words, ends = split_words(part.column("text"))
        begins = np.append(0, ends[:-1])
        spans = part.column("spans")
        text = pc.list_parent_indices(spans).to_numpy()
        depth = np.zeros(len(words) + 1, np.int64)
        for name, step in ((0, 1), (1, -1)):
            np.add.at(depth, pc.list_flatten(spans).field(name).to_numpy() + begins[text], step)
        kept = np.cumsum(depth[:-1]) == 0
        so_far = np.append(0, np.cumsum(kept))
        lists = pa.ListArray.from_arrays(pa.array(so_far[np.append(0, ends)].astype(np.int32)), words.filter(pa.array(kept)))
        n_words = ends - begins
        yield pa.RecordBatch.from_arrays(
            [
                part.column("row"),
                pa.array(n_words.astype(np.int64)),
                pa.array((n_words - (so_far[ends] - so_far[begins])).astype(np.int64)),
                pc.binary_join(lists, " "),
            ],
            ["row", "n_words", "n_removed", "kept_text"],
        )


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc``, ``content`` and ``spans``: word spans (from, to) that windows repeated from earlier documents cover.

    ``docs`` holds ``doc`` (bigint), ``content`` (a hash of the text) and ``text``.
    """
    kind = "doc bigint, content bigint, low int, high int"
    found = stored(docs.mapInArrow(_passages(length), f"{kind}, anchor bigint, passage bigint"), "passages")
    same = found.groupBy("anchor", "passage").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("n"))
    same = stored(same, "passage-groups")
    unlike = same.groupBy("anchor").agg(F.min("passage").alias("a"), F.max("passage").alias("b"), F.min("first").alias("f"), F.max("last").alias("l"))
    unlike = unlike.filter("a <> b and f <> l").select("anchor", F.lit(True).alias("open"))
    groups = same.join(unlike, "anchor", "left").filter("first <> last or open")
    judged = looked_up(found, stored(groups.select("anchor", "passage", "first", "open", "n"), "shared-passages"), ["anchor", "passage"])
    judged = stored(judged.filter("first < doc or open").select("doc", "content", "low", "high", (F.col("first") < F.col("doc")).alias("whole")), "judged")

    span = F.struct("low", "high")
    left = judged.filter("not whole").groupBy("doc", "content").agg(F.collect_set(span).alias("spans"))
    windows = docs.join(left, ["doc", "content"]).mapInArrow(_windows(length), "doc bigint, content bigint, low int, h1 bigint, h2 bigint")
    windows = stored(windows, "windows")
    firsts = windows.groupBy("h1", "h2").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts.filter("first <> last").drop("last"), "shared-windows")
    single = looked_up(windows, firsts, ["h1", "h2"]).filter("first < doc").withColumn("high", F.col("low") + length)
    return (
        judged.filter("whole").select("doc", "content", "low", "high")
        .unionByName(single.select("doc", "content", "low", "high"))
        .groupBy("doc", "content")
        .agg(F.collect_set(span).alias("spans"))
    )


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Take out every word covered by a window that also starts in a document with a smaller ``doc_id``.

    Returns all columns, with ``text`` as the kept words joined by single
    spaces, ``n_words`` (before) and ``n_removed``; existing columns of these
    two names are replaced. All windows are judged on the input. Repeats inside
    one document stay. Null and empty texts have no words. Rows without an id
    come last, and rows of equal id take nothing from each other. Repeated rows
    each get their row; an empty table gives no rows.
    """
    docs = without(docs, "n_words", "n_removed")
    names = docs.columns
    rows = docs.select(
        F.coalesce(col(doc_id).cast("bigint"), F.lit(LAST)).alias("doc"),
        F.xxhash64(text_of(text)).alias("content"),
        text_of(text).alias("text"),
        F.struct(*(col(c) for c in names if c != text), F.lit(0)).alias("row"),
    )
    spans = repeated_spans(rows.drop("row"), length)
    empty = F.array().cast("array<struct<low: int, high: int>>")
    joined = rows.join(spans, ["doc", "content"], "left").select("row", "text", F.coalesce("spans", empty).alias("spans"))
    row_type = joined.schema["row"].dataType.simpleString()
    done = joined.mapInArrow(_kept_words, f"row {row_type}, n_words bigint, n_removed bigint, kept_text string")
    kept = [F.col("kept_text").alias(text) if c == text else F.col("row").getField(c).alias(c) for c in names]
    return done.select(*kept, "n_words", "n_removed")
