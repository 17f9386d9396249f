"""Fingerprints of documents that add up over their paragraphs.

Each paragraph is hashed to a wide vector of numbers, and a document's
fingerprint is the sum of its paragraphs' vectors, place by place, modulo powers
of two. The order of paragraphs does not matter, and a paragraph is put in or
taken out by adding or subtracting its vector, without reading the rest.

A vector has two parts. The first ``EXACT`` places are filled by every
paragraph and tell different documents apart. The other ``SHARED`` places sum up
the paragraph's pairs of neighbouring words. Each pair fills only the place that
its hash names, so documents that have passages in common agree in the places
that only those fill. The places form levels, each of which takes half as many
pairs as the one before: short texts are compared by the first levels, and long
ones, which fill those completely, by later ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import col, stored, text_of

EXACT, EXACT_BITS = 8, 32
LEVELS, LEVEL_PLACES = 16, 16
SHARED, SHARED_BITS = LEVELS * LEVEL_PLACES, 16
#: A level with more filled places than this says little, since most of them mix several pairs.
CROWDED = LEVEL_PLACES * 3 // 4
#: A word, at most 16 characters of it, or one character of a script without spaces.
WORD = r"[^\s\x{2E80}-\x{10FFFF}]{1,16}|\S"

#: Neighbouring documents that a task brings together at a time, about, and the most ranges they are cut into.
NEIGHBOURS, MOST_RANGES = 2_000, 20_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time."""
    return F.transform(F.array(value), use)[0]


def _modulo(sums: Column) -> Column:
    """Sums brought back into the range of their places."""
    return F.transform(sums, lambda x, i: F.pmod(x, F.when(i < EXACT, 1 << EXACT_BITS).otherwise(1 << SHARED_BITS)))


def _pairs(line: Column) -> Column:
    """For each word of a line, with the one behind it, its place and above 0 its value there, in one number."""

    def placed(h: Column) -> Column:
        # Half of all hashes end in 1, a quarter in 10, and so on.
        level = F.least(F.bit_count((h - 1).bitwiseAND(F.bitwise_not(h))), F.lit(LEVELS - 1)).cast("bigint")
        place = level * LEVEL_PLACES + F.shiftrightunsigned(h, 20).bitwiseAND(LEVEL_PLACES - 1)
        return F.shiftleft(place, SHARED_BITS) + 1 + F.pmod(F.shiftrightunsigned(h, 24), F.lit((1 << SHARED_BITS) - 1))

    return _once(
        F.regexp_extract_all(line, F.lit(WORD), F.lit(0)),
        lambda words: F.transform(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))), placed),
    )


def _by_place(pairs: Column, places: int) -> Column:
    """The sum of values for each place. Pairs are dealt out in steps of four, so that each is looked at a few times only."""
    if places == 1:
        value = lambda v: v.bitwiseAND((1 << SHARED_BITS) - 1)
        return F.array(F.aggregate(pairs, F.lit(0).cast("bigint"), lambda s, v: s + value(v)))
    below = places // 4
    shift = SHARED_BITS + below.bit_length() - 1
    part = lambda i: F.filter(pairs, lambda v: F.shiftright(v, shift).bitwiseAND(3) == i)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: _once(part(i), lambda some: _by_place(some, below))))


def fingerprint(text: Column) -> Column:
    """The sums of a text's lines, ``array<bigint>``. Null and empty texts have none: all places are 0."""
    lines = F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n", -1))

    def sums(lines: Column) -> Column:
        exact = F.transform(
            F.sequence(F.lit(1), F.lit(EXACT)),
            lambda i: F.aggregate(lines, F.lit(0).cast("bigint"), lambda s, p: s + F.xxhash64(i, p).bitwiseAND((1 << EXACT_BITS) - 1)),
        )
        shared = _once(F.flatten(F.transform(lines, _pairs)), lambda pairs: _by_place(pairs, SHARED))
        return _modulo(F.concat(exact, shared))

    return _once(lines, sums)


def inserted(document: Column, lines: Column) -> Column:
    """The fingerprint of a document after the lines of another fingerprint are added to it."""
    return _modulo(F.zip_with(document, lines, lambda a, b: a + b))


def deleted(document: Column, lines: Column) -> Column:
    """The fingerprint of a document after lines that it has are taken out."""
    return _modulo(F.zip_with(document, lines, lambda a, b: a - b))


def as_hex(document: Column) -> Column:
    """A fingerprint as text of fixed length."""
    digits = lambda x, i: F.lpad(F.hex(x), F.when(i < EXACT, EXACT_BITS // 4).otherwise(SHARED_BITS // 4), F.lit("0"))
    return F.lower(F.array_join(F.transform(document, digits), ""))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: about the share of word pairs, among those of either document, that both have.

    If pairs fall on places at random, the part of places that stay empty tells
    how many pairs there are, and the part that agrees tells how many differ.
    Levels that the documents crowd are left out, except for the last, so this
    holds for any length. Equal fingerprints give 1.
    """
    both = F.slice(F.zip_with(a, b, lambda x, y: F.when(x != y, 2).when(x != 0, 1).otherwise(0)), EXACT + 1, SHARED)

    def pairs(places: Column, i: Column) -> Column:
        count = lambda most: F.size(F.filter(places, lambda p: p <= most))
        empty, agree = F.greatest(count(0), F.lit(0.5)), F.greatest(count(1), F.lit(0.5))
        used = (count(0) >= LEVEL_PLACES - CROWDED) | (i == LEVELS - 1)
        return F.struct(F.when(used, F.ln(agree / empty)).otherwise(0.0).alias("same"), F.when(used, F.ln(LEVEL_PLACES / empty)).otherwise(0.0).alias("all"))

    total = lambda levels, name: F.aggregate(levels, F.lit(0.0), lambda s, x: s + x[name])
    cut = lambda places: F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda i: pairs(F.slice(places, i * LEVEL_PLACES + 1, LEVEL_PLACES), i))
    share = _once(_once(both, cut), lambda levels: F.try_divide(total(levels, "same"), total(levels, "all")))
    return F.when(a == b, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def _ranges(docs: DataFrame, doc_id: str) -> Column:
    """The range of a row's id: ranges hold about as many rows each, however ids are spread. Without an id it is -1."""
    count = min(docs.select(F.count(col(doc_id))).first()[0] // NEIGHBOURS, MOST_RANGES)
    if count < 2:
        return F.when(col(doc_id).isNull(), -1).otherwise(0)
    cuts = docs.select(F.percentile_approx(col(doc_id).cast("double"), [i / count for i in range(1, count)], 10 * count)).first()[0]
    cuts = sorted(set(cuts))
    # Cuts are looked up in two steps: first the block, then the place in it.
    step = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    up_to = lambda some: F.size(F.filter(some, lambda cut: cut <= col(doc_id).cast("double")))
    block = up_to(F.lit([b[0] for b in blocks]))
    place = F.when(block == 0, 0).otherwise((block - 1) * step + up_to(F.get(F.array(*(F.lit(b) for b in blocks)), block - 1)))
    return F.when(col(doc_id).isNull(), -1).otherwise(place)


def with_next(docs: DataFrame, doc_id: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``, a struct of these columns of the row with the next smaller ``doc_id``.

    The last row is followed by the first. Rows without an id come last; rows
    with equal ids follow each other by their content. Ids are cut into ranges of
    equal numbers of rows, and the first row of each range is also sent to the one before it,
    so no task sees more than its range.
    """
    part = _ranges(docs, doc_id)
    row = F.struct(*(col(c) for c in docs.columns)).alias("row")
    tie = F.xxhash64(*(col(c) for c in columns)).alias("tie")
    rows = docs.select(row, col(doc_id).alias("id"), tie, part.alias("part"), F.lit(False).alias("guest"))
    # One row for each range.
    ends = rows.groupBy("part").agg(F.max("id").alias("first"))
    above = Window.orderBy(F.desc("part"))
    before = F.coalesce(F.lag("part").over(above), F.min("part").over(Window.partitionBy()))
    hosts = stored(ends.select("part", "first", before.alias("host")), "ranges").alias("h")
    guests = (
        rows.alias("r")
        .join(hosts, (F.col("r.part") == F.col("h.part")) & F.col("r.id").eqNullSafe(F.col("h.first")))
        .select("row", "id", "tie", F.col("host").alias("part"), F.lit(True).alias("guest"))
    )
    order = Window.partitionBy("part").orderBy("guest", F.desc_nulls_last("id"), "tie")
    following = F.lead(F.struct(*(F.col("row")[c].alias(c) for c in columns))).over(order)
    return rows.union(guests).withColumn("next", following).filter(~F.col("guest")).select("row.*", "next")


def half_replaced(text: Column, following: Column) -> Column:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(text.substr(F.lit(1), F.char_length(text) - half), following.substr(F.lit(1), half))


def compare_with_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """How alike fingerprints stay when half of a document changes, beside those of unrelated ones.

    Returns ``doc_id``, ``n_chars``, ``edited`` (the text with its last half
    taken from the next document), the fingerprints ``sums`` and
    ``edited_sums``, and the likeness to the edited text and to the next
    document as ``near_edited`` and ``near_next``. A null text counts as empty.
    A single document is followed by itself.
    """
    known = docs.select(col(doc_id).alias("doc_id"), text_of(text).alias("text"))
    known = known.withColumn("sums", fingerprint(F.col("text")))
    edited = with_next(known, "doc_id", ["text", "sums"]).withColumn("edited", half_replaced(F.col("text"), F.col("next.text")))
    return edited.withColumn("edited_sums", fingerprint(F.col("edited"))).select(
        "doc_id",
        F.char_length("text").cast("bigint").alias("n_chars"),
        "edited",
        "sums",
        "edited_sums",
        likeness(F.col("sums"), F.col("edited_sums")).alias("near_edited"),
        likeness(F.col("sums"), F.col("next.sums")).alias("near_next"),
    )
