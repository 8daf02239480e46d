"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed sparse random vector. Its word vector is the sum of the random vectors of
its neighbours over the whole corpus, so words used alike get alike vectors. Words share a fixed
number of slots by hash, which bounds the table of vectors. A document is the mean of its words'
vectors; a two-layer network with a fitted softmax temperature turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgauge.llm import spans
from rentgauge.llm.common import labelled_sample, stage

SLOTS, SIZE = 8192, 32
# Slots of word forms rather than words: a word said again at once, and one in capitals.
AGAIN, CAPITALS, RESERVED = 0, 1, 2

_table = lambda characters: np.isin(np.arange(256), list(characters.encode()))
_UPPER, _LOWER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("abcdefghijklmnopqrstuvwxyz")
_PUNCTUATION = np.array([33 <= i < 127 and not chr(i).isalnum() for i in range(256)])


def random_vectors(seed: int = 7) -> np.ndarray:
    """One vector per slot with two entries of +1 or -1."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((SLOTS, SIZE), dtype=np.float32)
    for _ in range(2):
        vectors[np.arange(SLOTS), rng.integers(0, SIZE, SLOTS)] += rng.choice([-1, 1], SLOTS)
    return vectors


def slots(block: spans.Block) -> tuple[np.ndarray, np.ndarray]:
    """The slot and text of each word; runs of punctuation are words too."""
    data = block.data
    mark = _PUNCTUATION[data]
    turn = np.zeros(len(data), dtype=bool)
    turn[1:] = mark[1:] != mark[:-1]
    starts, ends = block.runs(~spans.WHITE[data], turn)
    hashed = spans.byte_hashes(block, starts, ends)
    found = RESERVED + (hashed % np.uint64(SLOTS - RESERVED)).astype(np.int64)
    rows = block.rows_of(starts)
    word = np.flatnonzero(~mark[starts]) if len(starts) else starts
    upper, lower = (np.concatenate([[0], np.cumsum(t[data])]) for t in (_UPPER, _LOWER))
    loud = (upper[ends] - upper[starts] > 1) & (lower[ends] == lower[starts])
    found[loud] = CAPITALS
    same = word[1:][(hashed[word[1:]] == hashed[word[:-1]]) & (rows[word[1:]] == rows[word[:-1]])]
    found[same] = AGAIN
    return found, rows


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vectors of all slots, learned from every text: ``SLOTS`` rows of length 1, or 0 if unused.

    Each task adds up its own texts and sends one row per slot, so the result and what reaches the
    caller are of fixed size.
    """
    names = [f"v{i}" for i in range(SIZE)]

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = random_vectors()
        total = np.zeros((SLOTS, SIZE))
        for batch in batches:
            for block in spans.blocks(batch.column(0), 4 << 20):
                found, rows = slots(block)
                beside = rows[1:] == rows[:-1]
                pairs, times = np.unique((found[:-1] * SLOTS + found[1:])[beside], return_counts=True)
                left, right = pairs // SLOTS, pairs % SLOTS
                for i in range(SIZE):
                    total[:, i] += np.bincount(left, times * random[right, i], SLOTS)
                    total[:, i] += np.bincount(right, times * random[left, i], SLOTS)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(c) for c in total[used].T)], names=["slot", *names])

    sums = (docs.select("text").mapInArrow(contexts, "slot bigint, " + ", ".join(f"{n} double" for n in names))
            .groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    vectors = np.zeros((SLOTS, SIZE))
    vectors[sums["slot"].to_numpy(int)] = sums[names].to_numpy(float)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled_documents(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``(doc_id, pooled)``: the mean word vector of each whole text, zeros for one without words."""
    vectors = vectors.astype(np.float32)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in spans.blocks(batch.column(1)):
                found, rows = slots(block)
                total = np.zeros((len(block) + 1, SIZE), dtype=np.float32)
                edges = np.searchsorted(rows, np.arange(len(block)))
                filled = np.flatnonzero(np.bincount(rows, minlength=len(block)))
                if len(filled):
                    total[filled] = (np.add.reduceat(vectors[found], edges[filled])
                                     / np.bincount(rows, minlength=len(block))[filled, None])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.array(list(total[:-1]), pa.list_(pa.float32()))], names=["doc_id", "pooled"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pool, "doc_id bigint, pooled array<float>")


@dataclass
class Network:
    """Standardised inputs, one hidden layer, and a logit divided by the temperature."""

    center: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def _layers(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.c_[(pooled - self.center) / self.spread, np.ones(len(pooled))]
        active = np.c_[np.maximum(inputs @ self.hidden, 0), np.ones(len(pooled))]
        return inputs, active, active @ self.output

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        logits = self._layers(pooled)[2] / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(pooled: np.ndarray, good: np.ndarray, units: int = 32, epochs: int = 60,
          batch: int = 64, rate: float = 0.003, seed: int = 3) -> Network:
    """Fit by Adam on nine tenths of the rows, and the temperature on the last tenth."""
    rng = np.random.default_rng(seed)
    net = Network(pooled.mean(axis=0), pooled.std(axis=0) + 1e-6,
                  rng.normal(0, (2 / SIZE) ** 0.5, (SIZE + 1, units)), np.zeros(units + 1))
    aside = np.arange(len(pooled)) % 10 == 9
    x, y = pooled[~aside], good[~aside].astype(float)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.hidden, net.output)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows, step = order[at:at + batch], step + 1
            inputs, active, logits = net._layers(x[rows])
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * net.output[:-1] * (active[:, :-1] > 0)
            for weights, slope, (mean, square) in zip(
                    (net.hidden, net.output), (inputs.T @ back, active.T @ error), moments, strict=True):
                slope = slope + 1e-4 * weights
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weights -= rate * (mean / (1 - 0.9**step)) / (
                    np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        logits, truth = net._layers(pooled[aside])[2], good[aside]
        loss = lambda t: np.logaddexp(0, np.where(truth, -logits, logits) / t).mean()
        net.temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
    return net


def score_documents(docs: DataFrame, labels: DataFrame, may_learn: Column,
                    max_labelled: int = 20_000) -> DataFrame:
    """``(doc_id, score)``: how likely each document is good, from 0 to 1.

    Word vectors come from all texts; the network learns from at most ``max_labelled`` rows of
    ``labels`` (``quality`` 1 is good) for which ``may_learn`` holds. Every input row gives one row,
    also those with null or empty text. With fewer than two kinds of labels, the score of all is the
    share of good ones, or 0.5 without any.
    """
    pooled = stage(pooled_documents(docs, word_vectors(docs)), "pooled-documents")
    sample = labelled_sample(labels.where(may_learn), "quality", max_labelled)
    known = (pooled.join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(max_labelled).select("pooled", "label").toPandas())
    good = known["label"].to_numpy() == 1
    if len(set(good)) < 2:
        return pooled.select("doc_id", F.lit(float(good.mean()) if len(good) else 0.5).alias("score"))
    net = train(np.stack(known["pooled"]), good)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.scores(values))],
                                             names=["doc_id", "score"])

    return pooled.mapInArrow(score, "doc_id bigint, score double")
