"""Pack tokenized documents into training sequences of a fixed length.

Shortest-pack-first works on the histogram of lengths, not on documents: from
the longest length down, all pieces of one length are added at once to the
packs that are shortest so far. The histogram has at most one row per length,
so this runs on the driver whatever the size of the corpus. Its outcome, how
many packs follow which pattern of lengths, is joined back to the documents by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .bpe import encoder, portions
from .common import col, stored

PIECE_COLUMNS = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part bigint, nth bigint"


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go.

    Returns rows ``(length, first_rank, count, first_sequence, offset)``: of the
    pieces with this length, those ranked ``first_rank`` and up go to the
    sequences from ``first_sequence`` on, one each, at this offset.
    """
    # By used length: (number of packs, [(length, first rank, offset)]) for packs filled alike.
    packs: dict[int, list[tuple[int, list[tuple[int, int, int]]]]] = {}
    used_lengths: list[int] = []

    def add(used: int, count: int, members: list[tuple[int, int, int]]) -> None:
        if not packs.get(used):
            packs[used] = []
            heapq.heappush(used_lengths, used)
        packs[used].append((count, members))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            while used_lengths and not packs[used_lengths[0]]:
                heapq.heappop(used_lengths)
            if used_lengths and used_lengths[0] + length <= capacity:
                used = used_lengths[0]
                count, members = packs[used].pop()
                take = min(count, left)
                if take < count:
                    packs[used].append((count - take, [(m, r + take, o) for m, r, o in members]))
                add(used + length, take, [*members, (length, rank, used)])
            else:
                take = -(-left // (capacity // length))
                add(length, take, [(length, rank, 0)])
            rank += take
            left -= take

    rows, sequence = [], 0
    for used in sorted(packs, reverse=True):
        for count, members in packs[used]:
            rows += [(m, r, count, sequence, o) for m, r, o in members]
            sequence += count
    return rows


def tokenized_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, text: str, doc_id: str
) -> DataFrame:
    """Every document's ids and an end mark, cut into pieces of at most ``capacity``.

    ``part`` and ``nth`` number the pieces of equal length that one task made.
    """
    added = StructType.fromDDL(PIECE_COLUMNS + ", ids array<int>")
    schema = StructType(docs.select(col(doc_id).alias("doc_id")).schema.fields + added.fields)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in portions(batches, "text"):
            rows, ids, pieces = [], [], []
            for i, encoded in enumerate(encoder(tokenizer_json).encode(batch.column("text").to_pylist())):
                encoded += end
                total = len(encoded) // 4
                for start in range(0, total, capacity):
                    piece = encoded[4 * start : 4 * (start + capacity)]
                    length = len(piece) // 4
                    ids.append(i)
                    rows.append((start, length, zlib.crc32(piece), total, part, seen[length]))
                    seen[length] += 1
                    pieces.append(np.frombuffer(piece, "<i4"))
            numbers = np.array(rows, np.int64).reshape(-1, 6)
            columns = [batch.column("doc_id").take(pa.array(ids, pa.int64())), *map(pa.array, numbers.T), pa.array(pieces, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(col(doc_id).alias("doc_id"), col(text).cast("string").alias("text")).mapInArrow(cut, schema)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 2048,
    end_id: int = 1,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Pieces of documents and the sequence each one goes to.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence,
    without gaps from 0) and the ``ids`` themselves. A null text
    counts as empty and gives its end mark alone. Repeated rows are packed as
    documents of their own; other columns of ``docs`` are not returned.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized_pieces(docs, tokenizer_json, capacity, end_id, text, doc_id), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked_before"))
    # At most one row for each length up to the capacity.
    histogram = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_packs(histogram, capacity),
        "length bigint, first_rank bigint, count bigint, first_sequence bigint, offset bigint",
    )
    ranked = pieces.join(starts, ["length", "part"]).withColumn("rank", F.col("ranked_before") + F.col("nth")).alias("p")
    at = F.broadcast(places).alias("at")
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("count"))
    return ranked.join(at, (F.col("p.length") == F.col("at.length")) & inside).select(
        "doc_id",
        "start",
        "p.length",
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
        "ids",
    )
