"""The trie of all conversation prefixes: where conversations part, and what sharing their beginnings saves.

Each prefix of a conversation has a digest, the running exclusive-or of its
turns, each hashed with its place. A count-min sketch of all digests goes to
every task. Where it counts a prefix once, no other conversation begins like
this, nor do any of its longer prefixes have company: these nodes are written
where they stand. Only prefixes that may be shared are shuffled and grouped.

Every node belongs to its smallest conversation. Sums over the tree below a node
then need no walk: all nodes below it belong to conversations that pass it, and
only the smallest of these has nodes above it as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import col, looked_up, stored, text_of

#: Counters of one sketch row: eight for each prefix, but no more than this. One bit of each is sent around.
MOST_COUNTERS = 2**27
_KEY = ["k1", "k2"]


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` (from 1), the digest ``k1``, ``k2`` of the prefix it ends, that of the
    prefix before it (``p1``, ``p2``), and whether it is the ``last``.

    ``turns`` holds ``c``, ``turn``, ``h1``, ``h2`` and ``chars``. Turns are dealt out in order of
    conversation and turn, so a conversation of any length spreads over tasks; what its earlier
    parts add up to follows in a table with at most one row for each part.
    """
    width = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["c", F.asc_nulls_first("turn"), "h1", "h2"]
    laid = turns.repartitionByRange(width, *order).sortWithinPartitions(*order)
    laid = stored(laid.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "turns")
    earlier = Window.partitionBy("c").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = laid.groupBy("c", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("c", "part", F.sum("n").over(earlier).alias("before"), F.lead("part").over(Window.partitionBy("c").orderBy("part")).alias("next"))
    parts = F.broadcast(parts.filter("before is not null or next is not null"))
    here = Window.partitionBy("part", "c").orderBy("place")
    so_far = here.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        laid.join(parts, ["c", "part"], "left")
        .withColumn("depth", F.row_number().over(here) + F.coalesce("before", F.lit(0)))
        .withColumn("last", F.lead("place").over(here).isNull() & F.col("next").isNull())
        .withColumns({f"x{i}": F.xxhash64(F.lit(i), "depth", f"h{i}") for i in (1, 2)})
        .withColumns({f"s{i}": F.bit_xor(f"x{i}").over(so_far) for i in (1, 2)})
    )
    placed = stored(placed.select("c", "part", "depth", "chars", "last", "x1", "x2", "s1", "s2"), "prefixes")
    carried = placed.join(parts, ["c", "part"], "left_semi").groupBy("c", "part").agg(F.bit_xor("x1").alias("t1"), F.bit_xor("x2").alias("t2"))
    carried = F.broadcast(carried.select("c", "part", *(F.bit_xor(f"t{i}").over(earlier).alias(f"t{i}") for i in (1, 2))))
    digest = {f"k{i}": F.col(f"s{i}").bitwiseXOR(F.coalesce(f"t{i}", F.lit(0))) for i in (1, 2)}
    before = {f"p{i}": F.col(f"k{i}").bitwiseXOR(F.col(f"x{i}")) for i in (1, 2)}
    return placed.join(carried, ["c", "part"], "left").withColumns(digest).withColumns(before).select("c", "depth", "chars", "last", *digest, *before)


def count_min(found: DataFrame) -> list[np.ndarray]:
    """A sketch of two rows: for each counter a bit that says whether it counted more than one prefix."""
    counters = min(MOST_COUNTERS, 1 << max(15, (8 * found.count()).bit_length()))
    sketch = []
    for key in _KEY:
        counted = found.groupBy((F.col(key).bitwiseAND(counters - 1)).alias("at")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        # Spark numbers the chunks of bits from 1, and bits from the value 1 on.
        counted = counted.select((F.col("at") + 1).alias("at"))
        chunk, bit = F.bitmap_bucket_number("at").alias("chunk"), F.bitmap_bit_position("at")
        bits = counted.groupBy(chunk).agg(F.bitmap_construct_agg(bit).alias("bits"))
        row = np.zeros((counters >> 15, 4096), np.uint8)
        for r in bits.toLocalIterator():
            row[r.chunk - 1] = np.frombuffer(r.bits, np.uint8)
        sketch.append(row.reshape(-1))
    return sketch


def unshared(found: DataFrame, sketch: list[np.ndarray]):
    """A function of a digest's two halves: true if the sketch counted the prefix once."""
    rows = found.sparkSession.sparkContext.broadcast(sketch)

    @F.arrow_udf("boolean")
    def once(k1: pa.Array, k2: pa.Array) -> pa.Array:
        several = np.ones(len(k1), bool)
        for bits, key in zip(rows.value, (k1, k2)):
            at = key.to_numpy() & (8 * len(bits) - 1)
            several &= (bits[at >> 3] >> (at & 7) & 1).astype(bool)
        return pa.array(~several)

    return once


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's ``ids``, whose parts come in order, joined by commas."""
    key, state = None, None
    row = lambda: pa.RecordBatch.from_pydict({"k1": [key[0]], "k2": [key[1]], "ends_sha256": [state.hexdigest()]})
    for batch in batches:
        for k1, k2, ids in zip(*(batch.column(name).to_pylist() for name in ("k1", "k2", "ids"))):
            if (k1, k2) != key:
                if key:
                    yield row()
                key, state = (k1, k2), hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.encode())
    if key:
        yield row()


def _ends(shared: DataFrame) -> DataFrame:
    """For each shared prefix the hash of the conversations that end there, however many."""
    width = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ended = shared.filter("last").select(*_KEY, "c").repartitionByRange(width, *_KEY, "c").withColumn("part", F.spark_partition_id())
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("c")), lambda c: c.cast("string")), ",")
    parts = stored(ended, "ended").groupBy(*_KEY, "part").agg(ids.alias("ids"))
    parts = parts.repartition(*_KEY).sortWithinPartitions(*_KEY, "part")
    return parts.mapInArrow(_hash_in_order, "k1 bigint, k2 bigint, ends_sha256 string")


def _sha256(value: Column | str) -> Column:
    return F.sha2(F.lit(value) if isinstance(value, str) else value.cast("string"), 256)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``;
    ``conversations`` names in ``conv_id`` further conversations, which may have
    no turns. A node is known by ``conv_id``, the smallest conversation that
    begins like this, and ``depth``. ``parent_conv_id`` is that of the node above
    it, ``n_convs`` counts its conversations, ``n_children`` the nodes right below
    it and ``n_leaves`` those in its tree without any. ``saved_tokens`` adds up
    over its tree the characters of each last turn that need not be stored again.
    ``ends_sha256`` hashes the ids of the conversations that end here, in order
    and joined by commas.

    Turns follow ``turn``, null first; equal ones come in a fixed order. Null
    roles and texts count as empty, repeated rows as turns of their own. Rows
    without ``conv_id`` belong to no conversation. Other columns are ignored.
    Without conversations there are no rows.
    """
    said = [text_of("role"), text_of("text")]
    rows = turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint").alias("c"),
        col("turn").alias("turn"),
        F.xxhash64(*said).alias("h1"),
        F.xxhash64(F.lit(2), *said).alias("h2"),
        F.char_length(said[1]).cast("bigint").alias("chars"),
    )
    found = stored(prefixes(rows), "digests")
    once = unshared(found, count_min(found))
    found = stored(found.withColumns({"single": once(*_KEY), "below_single": once("p1", "p2") & (F.col("depth") > 1)}), "screened")

    # Every conversation passes the root, whose digest is zero.
    talked = found.select("c").distinct().withColumn("last", F.lit(False))
    if conversations is not None:
        ids = conversations.select(col("conv_id").cast("bigint").alias("c")).filter("c is not null").distinct()
        talked = talked.join(ids, "c", "full").select("c", F.coalesce("last", F.lit(True)).alias("last"))
    zero = F.lit(0).cast("bigint")
    root = talked.select("c", F.lit(0).alias("depth"), zero.alias("chars"), "last", *(zero.alias(k) for k in ("k1", "k2", "p1", "p2")), F.lit(False).alias("below_single"))
    shared = stored(found.filter("not single").drop("single").unionByName(root), "maybe-shared")
    alone = found.filter("single")

    same = {k: F.any_value(k).alias(k) for k in ("depth", "chars", "p1", "p2", "below_single")}
    nodes = shared.groupBy(*_KEY).agg(F.min("c").alias("m"), F.count(F.lit(1)).alias("n"), F.count_if("last").alias("ended"), *same.values())
    nodes = nodes.withColumn("leaf", (F.col("ended") == F.col("n")).cast("bigint")).withColumn("saved", (F.col("n") - 1) * F.col("chars"))
    nodes = stored(nodes, "nodes")

    # What each conversation's own nodes add up to, summed over the conversations that pass a node.
    own = nodes.select(F.col("m").alias("c"), "leaf", "saved").unionByName(alone.filter("last").select("c", F.lit(1).cast("bigint").alias("leaf"), zero.alias("saved")))
    own = own.groupBy("c").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    passing = shared.select(*_KEY, "c").join(own, "c").groupBy(*_KEY).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("all_saved"))
    above = F.coalesce(F.sum("saved").over(Window.partitionBy("m").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), zero)

    below = nodes.filter("depth > 0 and not below_single").select("p1", "p2").unionByName(alone.filter("not below_single").select("p1", "p2"))
    children = below.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    # A prefix counted as maybe shared below one that is not has one conversation, and so one child or none.
    one_child = F.when(F.col("ended") < F.col("n"), F.lit(1)).otherwise(0).cast("bigint")
    parents = stored(nodes.join(children, _KEY).select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("m").alias("parent"), F.col("n_children").alias("n")), "parents")
    whole = (
        nodes.withColumn("above", above)
        .join(passing, _KEY)
        .join(children, _KEY, "left")
        .join(_ends(shared), _KEY, "left")
        .select(
            F.col("m").alias("c"), "depth", "p1", "p2", "below_single", F.col("n").alias("n_convs"),
            F.coalesce("n_children", one_child).alias("n_children"), "n_leaves",
            (F.col("all_saved") - F.col("above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", _sha256("")).alias("ends_sha256"),
        )
    )
    single = alone.select(
        "c", "depth", "p1", "p2", "below_single", F.lit(1).cast("bigint").alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("bigint").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"),
        zero.alias("saved_tokens"), F.when(F.col("last"), _sha256(F.col("c"))).otherwise(_sha256("")).alias("ends_sha256"),
    )
    every = stored(whole.unionByName(single), "trie")
    linked = looked_up(every.filter("depth > 0 and not below_single"), parents, ["p1", "p2"])
    rest = every.filter("depth = 0 or below_single").withColumn("parent", F.when(F.col("depth") > 0, F.col("c")))
    return linked.unionByName(rest).select(
        F.col("c").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"), F.col("parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
