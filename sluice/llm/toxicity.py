"""Toxic documents by logistic regression, learnt online.

Features are hashed words, word pairs and pairs with one word skipped. FTRL-
proximal gives every feature a learning rate of its own and drives most weights
to exactly zero, so the model is a short list of weights that fits a broadcast
and a text is scored by looking its features up.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import col, text_of

HASH_BITS = 20
#: About so many labelled rows are learnt from; beyond that an even share of them, chosen by hash.
MAX_LABELLED = 20_000
PASSES = 3
RATE, DAMPING, L1, L2 = 0.5, 1.0, 5.0, 0.1
#: Documents scored at or above this are taken for toxic.
THRESHOLD = 0.3

WORDS = re.compile(rb"[^\x00-/:-@\[-`{-\x7f]+").findall


def features(text: str) -> np.ndarray:
    """The hashed n-grams and skip-grams of a text, repeats included."""
    words = np.fromiter(map(zlib.crc32, WORDS(text.lower().encode())), np.uint64)
    spread = lambda x, kind: ((x * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(kind << 60)) >> np.uint64(64 - HASH_BITS)
    follow = lambda gap: words[:-gap] * np.uint64(0xC2B2AE3D27D4EB4F) + words[gap:]
    return np.concatenate([spread(words, 0), spread(follow(1), 1), spread(follow(2), 2)]).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """Weights that are not zero; ``bias`` alone scores an empty text."""

    index: np.ndarray
    weight: np.ndarray
    bias: float

    def score_udf(self) -> Callable[[Column], Column]:
        """A function from a text column to a score from 0 to 1. Null reads as empty."""
        index, weight, bias = self.index, self.weight, self.bias

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            dense = np.zeros(1 << HASH_BITS)
            dense[index] = weight
            sums = []
            for text in texts:
                found = features(text.as_py() or "")
                sums.append(bias + dense[np.unique(found[dense[found] != 0])].sum())
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

        return score


def _learn(rows: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over the rows; the last place holds the bias, which is always on and has no L1.

    The bias starts from the share of toxic rows, taken as low while there are few rows.
    """
    toxic = sum(label for _, label in rows)
    start = np.log((toxic + 1) / (len(rows) - toxic + 10))
    size = (1 << HASH_BITS) + 1
    z, n, l1 = np.zeros(size), np.zeros(size), np.full(size, L1)
    l1[-1] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0)
        return -pull / ((DAMPING + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, label = rows[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(start + w.sum(), -30, 30))) - label
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / RATE
            z[at] += gradient - step * w
            n[at] += gradient**2
    w = weights(slice(None))
    w[-1] += start
    kept = np.flatnonzero(w)
    return kept, w[kept]


def sample_labels(labels: DataFrame, label: str, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``label`` of about ``MAX_LABELLED`` labelled rows, small enough to broadcast."""
    known = labels.filter(col(label).isNotNull() & col(doc_id).isNotNull()).select(
        col(doc_id).alias("doc_id"), (col(label) > 0).cast("int").alias("label")
    )
    share = min(1.0, MAX_LABELLED / max(1, known.count()))
    return known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", doc_id: str = "doc_id") -> Model:
    """Learn from the documents that ``labels`` marks 1 or 0.

    Rows without an id, a label or a document are left out. Without any
    labelled document, every text is scored 0. At most about ``MAX_LABELLED``
    rows are used, so one task can go over them in several passes.
    """
    marked = F.broadcast(sample_labels(labels, label, doc_id))
    rows = docs.select(col(doc_id).alias("doc_id"), text_of(text).alias("text")).join(marked, "doc_id")

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(features(t.as_py())) for t in texts], pa.list_(pa.int32()))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bias = np.array([1 << HASH_BITS], np.int32)
        data = [(np.append(f, bias), y) for b in batches for f, y in zip(b["features"], b["label"])]
        if data:
            index, weight = _learn(data)
            yield pd.DataFrame({"index": index, "weight": weight})

    learnt = (
        rows.select("doc_id", "label", hashed("text").alias("features"))
        .repartition(1)
        .sortWithinPartitions("doc_id", "label")
        .mapInPandas(learn, "index bigint, weight double")
        .collect()
    )
    found = {r["index"]: r["weight"] for r in learnt}
    bias = found.pop(1 << HASH_BITS, 0.0 if learnt else -30.0)
    return Model(np.array(list(found), np.int64), np.array(list(found.values()), float), bias)


def drop_toxic(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD``."""
    return docs.filter(model.score_udf()(text_of(text)) < THRESHOLD)
