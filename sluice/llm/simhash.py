"""Near-duplicate documents by SimHash, with distances to pivots as a filter.

Fingerprints of 64 bits that differ in at most ``max_bits`` agree in at least
two of ``max_bits + 2`` blocks, so every pair of blocks deals fingerprints into
buckets that lose no link. In a bucket, the Hamming distances of each
fingerprint to fixed pivots are computed once. By the triangle inequality, two
fingerprints whose distances to some pivot differ by more than ``max_bits`` are
further apart than that and are discarded unseen; the rest are compared bit by
bit. A bucket yields the edges of a spanning forest, never all its pairs, and
a crowded bucket is split into blocks that meet each other in separate tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import col, row_key, stored, text_of
from .graph import connected_components

SEED = 42
#: Bits of each byte value, least significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")

#: Reference fingerprints: rows of a Hadamard matrix, any two of them 32 bits apart.
PIVOTS = [sum((bin(i & j).count("1") & 1) << j for j in range(64)) for i in range(1, 17)]

#: Fingerprints of one bucket that a single task compares with as many others at most.
BUCKET_BLOCK = 4_096
#: Buckets up to this size are compared many at a time.
SMALL_BUCKET = 32


def simhash(text: bytes, words: int) -> int:
    """The fingerprint of a UTF-8 text: a bit is set if over half the shingles' hashes have it."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-words] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[words - 1 :].tolist())], "<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS.astype(np.int64)
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def simhash_udf(words: int) -> Callable[[Column], Column]:
    """A function from a text, as binary, to its fingerprint as a bigint."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or b"", words) for t in texts], np.uint64).view(np.int64))

    return fingerprints


class PivotTable:
    """Distances of fingerprints to the pivots, and searches that use them."""

    def __init__(self, prints: np.ndarray, max_bits: int):
        self.prints, self.max_bits = prints, max_bits
        self.distances = [np.bitwise_count(prints ^ np.uint64(p)).astype(np.int8) for p in PIVOTS]

    def close(self, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        """Places in ``b`` whose fingerprint is near the one at ``a`` (one for all, or one each)."""
        at = np.arange(len(b))
        of = (lambda: a) if np.isscalar(a) else (lambda: a[at])
        for distance in self.distances:
            at = at[np.abs(distance[of()] - distance[b[at]]) <= self.max_bits]
            if not len(at):
                return at
        return at[np.bitwise_count(self.prints[of()] ^ self.prints[b[at]]) <= self.max_bits]

    def forest(self, start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Edges that connect what is connected among the fingerprints from start to end."""
        left = np.arange(start, end)
        while len(left):
            reached, left = [int(left[0])], left[1:]
            while reached and len(left):
                node = reached.pop()
                found = self.close(node, left)
                if len(found):
                    near = left[found]
                    yield np.full(len(near), node), near
                    reached += near.tolist()
                    left = np.delete(left, found)


def bucket_edges(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Near fingerprints within each bucket; buckets begin at ``starts``."""
    table = PivotTable(prints, max_bits)
    ends = np.append(starts[1:], len(prints))
    sizes = ends - starts
    found = [e for s, n in zip(starts[sizes > SMALL_BUCKET], ends[sizes > SMALL_BUCKET]) for e in table.forest(s, n)]
    small = sizes <= SMALL_BUCKET
    end_of = np.repeat(np.where(small, ends, 0), sizes)
    place = np.arange(len(prints))
    for step in range(1, SMALL_BUCKET):
        place = place[place + step < end_of[place]]
        if not len(place):
            break
        near = place[table.close(place, place + step)]
        found.append((near, near + step))
    if not found:
        return prints[:0], prints[:0]
    a, b = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    return prints[a], prints[b]


def near_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct fingerprints in column ``print``."""
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    dealt = prints.select(
        "print",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(signed(x | y))).alias("bits"))
                    for i, (x, y) in enumerate(combinations(masks, 2))
                )
            )
        ).alias("bucket"),
    ).select("print", "bucket.pair", "bucket.bits")
    crowded = dealt.groupBy("pair", "bits").count().filter(F.col("count") > BUCKET_BLOCK)
    parts = F.coalesce(F.ceil(F.col("count") / BUCKET_BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.hash("print"), parts)
    met = (
        dealt.join(crowded, ["pair", "bits"], "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("pair", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    )
    key = ["pair", "bits", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((5, 0), np.int64)

        def edges(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
            a, b = bucket_edges(rows[4].view(np.uint64), starts, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])], axis=1)
            starts = np.flatnonzero(np.append(True, (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)))
            # The last bucket may go on in the next batch.
            held = rows[:, starts[-1] :].copy()
            if len(starts) > 1:
                yield edges(np.ascontiguousarray(rows[:, : starts[-1]]), starts[:-1])
        if held.shape[1]:
            yield edges(held, np.array([0]))

    return met.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "a bigint, b bigint")


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """For each fingerprint in ``print`` the least ``pick`` among all rows it is linked to."""
    distinct = stored(rows.groupBy("print").agg(F.min("pick").alias("pick")), "fingerprints")
    roots = connected_components(near_prints(distinct.select("print"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "pick", F.coalesce("root", "print").alias("root")
    )
    return rooted.join(rooted.groupBy("root").agg(F.min("pick").alias("first")), "root").select("print", "first")


def _rows(docs: DataFrame, words: int, text: str, doc_id: str) -> DataFrame:
    """A narrow row for each document, with its fingerprint and what ranks it in its component."""
    return stored(
        docs.select(
            col(doc_id).alias("doc_id"),
            simhash_udf(words)(text_of(text).cast("binary")).alias("print"),
            F.struct(col(doc_id).isNull().alias("unnamed"), col(doc_id).alias("doc_id"), *row_key(text, doc_id)).alias("pick"),
        ),
        "simhash",
    )


def near_duplicates(
    docs: DataFrame, words: int = 4, max_bits: int = 4, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, null only if no document there has an id. A null text counts as
    empty. Texts without words have fingerprint zero and are linked like any
    other. Repeated rows each get their row; an empty table gives none.
    """
    rows = _rows(docs, words, text, doc_id)
    return rows.join(_components(rows, max_bits), "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 4, max_bits: int = 4, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row of ``docs`` from each component of ``near_duplicates``: the smallest ``doc_id``."""
    kept = _components(_rows(docs, words, text, doc_id), max_bits).select("first.k1", "first.k2").distinct()
    keys = ["k1", "k2"]
    tagged = docs.select(F.struct(*(col(c) for c in docs.columns)).alias("row"), *row_key(text, doc_id))
    first = Window.partitionBy(*keys).orderBy(*keys)
    return tagged.join(kept, keys, "left_semi").withColumn("nth", F.row_number().over(first)).filter("nth = 1").select("row.*")
