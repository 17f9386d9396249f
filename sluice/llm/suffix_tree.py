"""Score texts with a probabilistic suffix tree over tokens.

A state of the tree is a context: the last tokens written, one or more of them.
The longest context in the tree that ends the text so far says how likely each
next token is. Contexts grow by whole tokens. One is tried if it was seen
``LEAST_SEEN`` times and is retained both without its first and without its last
token; it is retained if what follows it diverges from what follows the next
shorter context. Growth ends where no longer context passes, so the corpus
alone decides how long contexts get and how many there are.

A context lists the tokens seen after it at least twice. All other tokens share
the weight of what was seen once and of one more for each listed token, dealt out
as the next shorter context would; the last in this chain is the frequency of
tokens in the corpus, with room for unknown ones. In logarithms a text's
probability is then a sum over its runs of tokens: each run in the tree adds what
its last token gains as a listed one, and what is left to unlisted tokens after
the run. So the tree is one Spark table of runs, named by 64-bit hashes, and
scoring is a join with it. Tasks hold its most frequent runs, and bits that tell
most runs that are not in it; both are bounded, and what they leave open is
joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.storage import broadcast_meanwhile, shuffles_released, stored_meanwhile

from .bpe import portions
from .common import col, stored, text_of

#: Least occurrences of a context.
LEAST_SEEN = 20
#: Least divergence, in nats, of a retained context from the next shorter one.
DIVERGENCE = 0.1
#: Added to every token's count, as well as to that of unknown tokens.
UNSEEN = 0.1
#: Runs counted before a task passes its counts on.
HELD_RUNS = 1 << 20
#: Most bits that tell runs outside a table, and most rows of frequent runs that a task holds.
MOST_BITS, PLACES = 1 << 27, 1 << 21
#: Tasks hold runs that make up at least one in so many tokens, so the share of runs that is joined
#: doesn't depend on the size of the corpus.
FREQUENT = 1 << 22
#: Portions in which documents are joined with rare runs, so that less is on disk at a time.
PORTIONS = 3
#: Runs are counted in portions of about one run for so many tokens at most, for the same reason.
TOKENS_PER_RUN = 2
_TURN = 5
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 1 << 10
_LOW_HALF = np.uint64((1 << 32) - 1)
_END = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, text after text, and the number of tokens in each text.

    Tokens are lower-case words between ASCII white space, then the end of the text.
    """
    parts = texts.to_pylist()
    joined = b"\n".join([b"", *parts, bytes(8)]).lower()
    data = np.frombuffer(joined, np.uint8)[:-8]
    white = _WHITE[data]
    starts, ends = (np.flatnonzero(white[1:] != white[:-1]) + 1).reshape(-1, 2).T
    size = ends - starts
    # Words are read eight bytes at a time, all words at once.
    eights = np.ndarray(len(data), "<u8", joined, strides=(1,))
    words = mixed(size.astype(np.uint64))
    going, at = np.flatnonzero(size <= _LONG_WORD), 0
    while len(going):
        rest = np.minimum(size[going] - at, 8)
        words[going] = mixed(words[going] ^ eights[starts[going] + at] & _FIRST_BYTES[rest])
        at += 8
        going = going[size[going] > at]
    for i in np.flatnonzero(size > _LONG_WORD):
        words[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    text_ends = np.cumsum([len(part) + 1 for part in parts])
    text_no = np.searchsorted(text_ends, starts, "right")
    found = np.full(len(words) + len(parts), _END)
    found[np.arange(len(words)) + text_no] = words
    return found, np.bincount(text_no, minlength=len(parts)) + 1


def turned(run: np.ndarray | Column) -> np.ndarray | Column:
    """The name of a run before the token that follows is added to it."""
    if isinstance(run, Column):
        return F.shiftleft(run, _TURN).bitwiseOR(F.shiftrightunsigned(run, 64 - _TURN))
    return run << np.uint64(_TURN) | run >> np.uint64(64 - _TURN)


def extended(run: np.ndarray, token: np.ndarray) -> np.ndarray:
    """The name of a run with one more token at its end. The empty run is 0."""
    return turned(run) ^ token


def runs(hashes: np.ndarray, lengths: np.ndarray, bits: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the places where a run ends that may be in the tree, and the names of runs by place.

    ``bits`` has the marks of all runs of each length. A run in the tree is also
    there without its first and without its last token, so only those are tried.
    """
    at, names = np.arange(len(hashes)), hashes.copy()
    for length, of_length in enumerate(bits):
        if length:
            at = followers(at, at, lengths)
            names[at] = extended(names[at - 1], hashes[at])
        at = at[marked(of_length, names[at])]
        yield at, names


def followers(at: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Those of the places ``at`` that come right after one of ``after`` in the same text."""
    follows = np.zeros(lengths.sum() + 1, bool)
    follows[after + 1] = True
    follows[np.cumsum(lengths)] = False
    return at[follows[at]]


def marks(names: DataFrame, each: int = 8) -> np.ndarray:
    """Bits that are set for all runs of a table: ``each`` so many, but at most ``MOST_BITS``."""
    size = min(MOST_BITS, 1 << max(15, (each * names.count()).bit_length()))
    # Spark numbers the chunks of bits from 1, and bits from the value 1 on.
    place = names.select((F.col("run").bitwiseAND(size - 1) + 1).alias("at"))
    chunks = place.groupBy(F.bitmap_bucket_number("at").alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    found = np.zeros((size >> 15, 4096), np.uint8)
    for r in chunks.collect():
        found[r.chunk - 1] = np.frombuffer(r.bits, np.uint8)
    return found.reshape(-1)


def marked(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    at = names & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes and numbers of tokens, as ``hashed`` gives them, of a column ``text`` or ``passage``."""
    for batch in batches:
        if "text" in batch.schema.names:
            for portion in portions([batch], "text"):
                yield hashed(portion.column("text"))
        else:
            lists = batch.column("passage")
            yield lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy().astype(np.int64)


def longer_runs(hashes: np.ndarray, lengths: np.ndarray, bits: list[np.ndarray], contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places where a run ends that is one token longer than those ``bits`` has marks of, and the names of these by place.

    Left out are runs where marks tell that the run without its last token is none
    of ``contexts``, or that the run without its first is not in the tree.
    """
    for at, names in runs(hashes, lengths, bits):
        pass
    at = followers(at, at, lengths)
    return at[marked(contexts, names[at - 1])], names


def passages(texts: DataFrame, held: Broadcast) -> DataFrame:
    """The stretches of all texts that longer runs cover, as lists of token hashes.

    Runs that are longer still consist of such runs, so each lies in one ``passage``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, contexts = held.value
        for hashes, lengths in tokens(batches):
            at, _ = longer_runs(hashes, lengths, bits, contexts)
            size = len(hashes) + 1
            covered = np.cumsum(np.bincount(at - len(bits), minlength=size) - np.bincount(at + 1, minlength=size))[:-1] > 0
            starts = covered & ~np.append(False, covered[:-1])
            first = np.cumsum(lengths) - lengths
            starts[first] = covered[first]
            offsets = np.append(np.flatnonzero(starts[covered]), covered.sum())
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[covered].view(np.int64)))
            yield pa.RecordBatch.from_arrays([found], ["passage"])

    return texts.mapInArrow(cut, "passage array<bigint>")


def in_portion(names: np.ndarray | Column, portion: int, of: int) -> np.ndarray | Column:
    """Whether runs belong to one ``of`` so many portions, dealt out by name."""
    if isinstance(names, Column):
        return F.pmod(names, F.lit(of)) == portion
    return names.view(np.int64) % of == portion


def count_runs(texts: DataFrame, held: Broadcast, portion: int = 0, of: int = 1) -> DataFrame:
    """The number ``n`` of each of the ``longer_runs`` of all texts.

    ``context`` is the run without its last token and ``rest`` without its first.
    Without marks of shorter runs, single tokens are counted as ``rest``. Only runs
    with their ``rest`` in one ``portion`` of several are counted.
    """

    def summed(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        context, rest, names = (np.concatenate(part) for part in zip(*parts))
        # Rows of one context side by side take less room in the shuffle.
        order = np.argsort(context & ~_LOW_HALF | names & _LOW_HALF)
        names = names[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
        n = np.diff(np.append(first, len(names)))
        columns = [pa.array(part[order[first]].view(np.int64)) for part in (context, rest)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n)], ["context", "rest", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, contexts = held.value
        parts, size = [], 0
        for hashes, lengths in tokens(batches):
            if bits:
                at, names = longer_runs(hashes, lengths, bits, contexts)
                at = at[in_portion(names[at], portion, of)] if of > 1 else at
                parts.append((names[at - 1], names[at], extended(names[at - 1], hashes[at])))
            else:
                parts.append((np.zeros_like(hashes), hashes, hashes))
            size += len(parts[-1][0])
            if size > HELD_RUNS:
                yield summed(parts)
                parts, size = [], 0
        if parts:
            yield summed(parts)

    counts = texts.mapInArrow(count, "context bigint, rest bigint, n bigint")
    return counts.repartition("rest").groupBy("rest", "context").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Model:
    """``tree`` has for a ``run`` its number ``n``, ``base`` (for single tokens: log10 of their frequency
    by that of an unknown one, else 0) and ``gain``, what the run adds to a text's log10 probability.
    A run that is a context has a second row, which adds to the first. ``bits`` marks the runs of each length."""

    tree: DataFrame
    train_tokens: int
    distinct_tokens: int
    bits: list[np.ndarray]

    @property
    def longest(self) -> int:
        return len(self.bits)


def states(followed: DataFrame) -> DataFrame:
    """The rows of retained contexts, with the weight ``open`` of unlisted tokens and that of ``all``.

    ``followed`` lists the tokens after each context with their number ``n``, the
    context's own number ``seen``, and the probability ``shorter`` after the next
    shorter context.
    """
    n, seen, listed, likely = (F.col(c) for c in ("n", "seen", "listed", "likely"))
    of_context = Window.partitionBy("context")
    sums = {
        "listed": F.sum("n"),
        "tokens": F.count(F.lit(1)),
        "likely": F.sum("shorter"),
        "surprise": F.sum(n * F.log(n / F.col("shorter"))),
    }
    once = (seen - listed) / seen
    of_once = F.when(listed < seen, once * F.log(once / F.greatest(1 - likely, F.lit(1e-12)))).otherwise(0.0)
    divergence = (F.col("surprise") - listed * F.log(seen)) / seen + of_once
    return (
        followed.withColumns({name: total.over(of_context) for name, total in sums.items()})
        .filter(divergence >= DIVERGENCE)
        .withColumns({"open": seen - listed + F.col("tokens"), "all": seen + F.col("tokens")})
        .drop(*sums)
    )


def train(docs: DataFrame, text: str = "text") -> Model:
    """Learn from all texts of ``docs``. Null counts as empty; an empty table gives a model without tokens."""
    with shuffles_released(docs.sparkSession), ExitStack() as meanwhile:
        return grown(docs.select(text_of(text).cast("binary").alias("text")), meanwhile)


def grown(texts: DataFrame, meanwhile: ExitStack) -> Model:
    """The tree of a table of texts, one length of runs after the other.

    Once longer runs cover little of the texts, only those passages are read on;
    they are stored until ``meanwhile`` ends.
    """
    spark, whole = texts.sparkSession, True
    with broadcast_meanwhile(spark, ([], None)) as held:
        words = stored(count_runs(texts, held).select(F.col("rest").alias("run"), "n"), "words")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    total = size["n"] + UNSEEN * (size["v"] + 1)
    n, unlisted = F.col("n"), F.col("open") * F.col("shorter")
    parts = [words.select("run", "n", F.log10((n + UNSEEN) / UNSEEN).alias("base"), F.lit(0.0).alias("gain"))]
    # Runs of the present length with the probability ``p`` of their last token, and those of them tried as contexts.
    known = words.filter("n > 1").select("run", ((n + UNSEEN) / total).alias("p"))
    # ``inner`` is a context without its first token: what comes before the last token of the run and of its ``rest``.
    tried = words.filter(n >= LEAST_SEEN).withColumn("inner", F.lit(0).cast("bigint"))
    bits, repeated = [marks(words)], [marks(known)]
    while places := tried.agg(F.sum("n")).first()[0]:
        with broadcast_meanwhile(spark, (repeated, marks(tried, each=64))) as held, ExitStack() as level_only:
            if whole and 2 * places * (len(repeated) + 1) <= size["n"]:
                texts, whole = meanwhile.enter_context(stored_meanwhile(passages(texts, held), "passages")), False
            shorter = known.select(F.col("run").alias("rest"), F.col("p").alias("shorter"))
            of, counted = -(-TOKENS_PER_RUN * places // size["n"]), []
            for portion in range(of):
                counts = count_runs(texts, held, portion, of).filter("n > 1")
                counts = counts.join(shorter.filter(in_portion(F.col("rest"), portion, of)), "rest")
                counted.append(level_only.enter_context(stored_meanwhile(counts, "counts")) if of > 1 else counts)
            followed = reduce(DataFrame.unionByName, counted).join(
                tried.select(F.col("run").alias("context"), F.col("n").alias("seen"), "inner"), "context"
            )
            # Only runs that may be tried as contexts need ``rest`` again.
            level = states(followed).select(
                "context",
                "seen",
                "open",
                "all",
                turned(F.col("context")).bitwiseXOR(turned(F.col("inner"))).bitwiseXOR(F.col("rest")).alias("run"),
                F.when(n >= LEAST_SEEN, F.col("rest")).alias("rest"),
                "n",
                "shorter",
            )
            level = stored(level, "runs")
        retained = level.groupBy("context").agg(*(F.first(c).alias(c) for c in ("seen", "open", "all")))
        retained = stored(retained, "contexts")
        no_base = F.lit(0.0).alias("base")
        parts.append(retained.select(F.col("context").alias("run"), F.col("seen").alias("n"), no_base, F.log10(F.col("open") / F.col("all")).alias("gain")))
        parts.append(level.select("run", "n", no_base, F.log10((n + unlisted) / unlisted).alias("gain")))
        known = level.select("run", ((n + unlisted) / F.col("all")).alias("p"))
        tried = level.filter(n >= LEAST_SEEN).join(retained.select(F.col("context").alias("rest")), "rest", "left_semi")
        tried = stored(tried.select("run", "n", F.col("rest").alias("inner")), "tried")
        bits.append(marks(known))
        repeated.append(bits[-1])
    return Model(reduce(DataFrame.unionByName, parts), size["n"], size["v"], bits)


def frequent_runs(model: Model) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The least ``n`` of a frequent run, marks of these runs, their names in order, and ``base`` and ``gain`` of each.

    They make up one in ``FREQUENT`` tokens and have at most ``PLACES`` rows.
    """
    rows = model.tree.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("n")).toArrow()
    reach = int(np.searchsorted(np.cumsum(rows["rows"].to_numpy()), PLACES, "right"))
    least = max(rows["n"][reach].as_py() + 1 if reach < len(rows) else 0, model.train_tokens // FREQUENT)
    found = model.tree.filter(F.col("n") >= least).groupBy("run").agg(F.sum("base").alias("base"), F.sum("gain").alias("gain"))
    names, base, gain = (column.to_numpy() for column in found.orderBy("run").toArrow().columns)
    flags = np.zeros(1 << max(15, (8 * len(names)).bit_length()), bool)
    flags[names & len(flags) - 1] = True
    return least, np.packbits(flags, bitorder="little"), names, base, gain


def score(docs: DataFrame, model: Model, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The log10 probability of every text.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score`` (by the frequency of tokens
    alone) and ``score``. A null text counts as empty and has its end as only
    token. Repeated rows each get their row; an empty table gives none. ``docs`` is
    read once for each of ``PORTIONS``, dealt out by ``doc_id``.
    """
    with shuffles_released(docs.sparkSession):
        return scored(docs.select(col(doc_id).alias("doc_id"), text_of(text).cast("binary").alias("text")), model)


def scored(rows: DataFrame, model: Model) -> DataFrame:
    """The scores of a table with ``doc_id`` and ``text``."""
    least, *frequent = frequent_runs(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, often, names, base, gain = held.value
        for batch in portions(batches, "text"):
            hashes, lengths = hashed(batch.column("text"))
            text_no = np.repeat(np.arange(len(lengths)), lengths)
            sums, others = np.zeros((3, len(lengths))), []
            for at, of_place in runs(hashes, lengths, bits):
                run = of_place[at].view(np.int64)
                here = marked(often, of_place[at])
                place = np.searchsorted(names[:-1], run[here])
                found = names[place] == run[here] if len(names) else np.zeros(0, bool)
                here[here] = found
                place, of = place[found], text_no[at[here]]
                for i, values in enumerate((base[place] > 0, base[place], gain[place])):
                    sums[i] += np.bincount(of, values, len(lengths))
                others.append((text_no[at[~here]], run[~here]))
            of, run = (np.concatenate(part) for part in zip(*others))
            ends = np.cumsum(np.bincount(of, minlength=len(lengths)))
            run = pa.array(run[np.argsort(of, kind="stable")])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(lengths),
                    *(pa.array(s) for s in sums),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), run),
                ],
                ["doc_id", "n_tokens", "known", "base", "gain", "runs"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, known double, base double, gain double, runs array<bigint>"
    rare = model.tree.filter(F.col("n") < least).select("run", "base", "gain")
    sums = {"known_too": F.sum((F.col("base") > 0).cast("int")), "base_too": F.sum("base"), "gain_too": F.sum("gain")}
    both = lambda name: F.col(name) + F.coalesce(F.col(f"{name}_too"), F.lit(0))
    unknown = UNSEEN / (model.train_tokens + UNSEEN * (model.distinct_tokens + 1))
    base = F.col("n_tokens") * F.log10(F.lit(unknown)) + both("base")
    scores = []
    with broadcast_meanwhile(rows.sparkSession, (model.bits, *frequent)) as held:
        for portion in range(PORTIONS):
            texts = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(PORTIONS)) == portion)
            with stored_meanwhile(texts.mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id()), "tokens") as seen:
                joined = seen.select("row", F.explode("runs").alias("run")).join(rare, "run")
                joined = joined.groupBy("row").agg(*(total.alias(name) for name, total in sums.items()))
                found = seen.drop("runs").join(joined, "row", "left").select(
                    "doc_id",
                    "n_tokens",
                    both("known").cast("bigint").alias("n_known"),
                    F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
                    base.alias("base_score"),
                    (base + both("gain")).alias("score"),
                )
                scores.append(stored(found, "scores"))
    return reduce(DataFrame.unionByName, scores)
