"""Sentence sentiment by a small pretrained neural network.

A sentence is the sum of the vectors of its words; unknown words add nothing. Every unit of the one
hidden layer answers ``tanh(weights . sentence + bias)`` and gives that share of its votes to the
five labels. The label with the most votes wins, the lower one if two have as many. With ``tanh`` a
sentence without a known word is neutral under balanced biases, which a layer of one-sided answers
would not give.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgauge.functions.text import tokens

# The model travels with every task, so its tables may hold so many numbers at most (128 MB).
MAX_NUMBERS = 1 << 24


@dataclass(frozen=True)
class SentimentModel:
    """The network's parameters: ``vectors`` has a row a word and a last row of zeros for all others."""

    words: pa.Array
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    votes: np.ndarray

    @classmethod
    def load(cls, vectors: DataFrame, units: DataFrame) -> SentimentModel:
        """Read a model from its tables ``(word, vector)`` and ``(unit, weights, bias, votes)``."""
        for table, column in ((vectors, "vector"), (units, "weights")):
            if (table.agg(F.sum(F.size(column))).first()[0] or 0) > MAX_NUMBERS:
                raise ValueError(f"the model has more than {MAX_NUMBERS} numbers in {column!r}")
        layer = units.orderBy("unit").toPandas()
        known = vectors.orderBy("word").toPandas()
        weights = np.array(layer["weights"].to_list(), dtype=float)
        zero = np.zeros((1, weights.shape[1]))
        return cls(pa.array(known["word"], pa.string()), np.vstack([*known["vector"], zero]), weights,
                   layer["bias"].to_numpy(dtype=float), np.array(layer["votes"].to_list(), dtype=float))

    def labels(self, sentences: pa.ListArray) -> np.ndarray:
        """The label, 0 (very negative) to 4 (very positive), of each list of lower-case words."""
        sizes = pc.fill_null(pc.list_value_length(sentences), 0).to_numpy(zero_copy_only=False)
        found = pc.index_in(sentences.flatten(), value_set=self.words)
        places = pc.fill_null(found, len(self.words)).to_numpy(zero_copy_only=False)
        sums = np.zeros((len(sizes), self.vectors.shape[1]))
        full = np.flatnonzero(sizes)
        if len(full):
            starts = (np.cumsum(sizes) - sizes)[full]
            sums[full] = np.add.reduceat(self.vectors[places], starts)
        return (np.tanh(sums @ self.weights.T + self.biases) @ self.votes).argmax(axis=1)

    def label_sentences(self, sents: DataFrame) -> DataFrame:
        """``sents`` with a column ``sentiment``; Arrow batches of words go through the network in their task."""
        label = F.arrow_udf(lambda words: pa.array(self.labels(words), pa.int32()), "int")
        return sents.withColumn("sentiment", label(tokens(F.col("sentence"))))
