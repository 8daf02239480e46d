"""SentencePiece encoding and decoding by unigram Viterbi over a double-array trie.

Each text is split into the pieces whose log scores add up to the most. The pieces lie in a
double-array trie: two flat arrays in which one addition and one comparison follow a byte. Bytes
that no piece covers become byte pieces, so decoding gives back every text exactly. The marker that
stands for a space in the pieces is a plain space here; a marker character in a text is encoded as
bytes and therefore survives too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgauge.llm import spans
from rentgauge.llm.bpe import WordIds

MARKER = "▁"
# A byte piece costs more than any split into real pieces.
BYTE_SCORE = -1e4
# How many places for the children of a state are tried at once.
SEARCH = 64


@dataclass
class Trie:
    """State ``s`` goes to ``base[s] + byte`` if that state's ``parent`` is ``s``; 0 is the root."""

    base: np.ndarray
    parent: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, keys: dict[bytes, int]) -> "Trie":
        children: dict[bytes, list[int]] = {b"": []}
        for key in sorted(keys):
            for end in range(1, len(key) + 1):
                if key[:end] not in children:
                    children[key[:end]] = []
                    children[key[:end - 1]].append(key[end - 1])
        size = 8 * len(children) + 4096
        base, parent, value = np.zeros(size, int), np.full(size, -1), np.full(size, -1)
        taken = np.zeros(size, dtype=bool)
        taken[0], state = True, {b"": 0}
        low = roomy = 1  # the first free state, and where several children last found room
        for prefix in sorted(children, key=lambda p: (len(p), p)):
            at = state[prefix]
            value[at] = keys.get(prefix, -1)
            if not children[prefix]:
                continue
            below = np.array(sorted(children[prefix]))
            if len(below) == 1:
                while taken[low] or low <= below[0]:
                    low += 1
                start = low - int(below[0])
            else:
                while not (free := ~taken[roomy + np.arange(SEARCH)[:, None] + below].any(axis=1)).any():
                    roomy += SEARCH
                start = roomy = roomy + int(free.argmax())
            base[at] = start
            taken[start + below], parent[start + below] = True, at
            state.update((prefix + bytes([b]), start + b) for b in below.tolist())
        return cls(*(a.astype(np.int32) for a in (base, parent, value)))


@dataclass
class PieceModel:
    """Pieces with their ids and log scores, and the id of the piece of each single byte."""

    pieces: list[bytes]
    scores: np.ndarray
    trie: Trie
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a SentencePiece model that has byte pieces.

        Models made by merging keep the rank of each merge, not a probability; by Zipf's law the log
        probability falls with the log of the rank.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(count)])
        plain = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i)
                                                 or model.is_unused(i) or model.is_byte(i))]
        if np.array_equal(scores[plain], np.round(scores[plain])):
            ranks = -scores + 1
            scores = -np.log(np.maximum(ranks, 1)) - np.log(np.log(count) + 0.58)
        pieces, byte_ids = [b""] * count, np.zeros(256, dtype=np.int64)
        for i in range(count):
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[3:5], 16)
                pieces[i], byte_ids[byte] = bytes([byte]), i
        if not byte_ids.any():
            raise ValueError("the model has no byte pieces")
        for i in plain:
            pieces[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
        return cls(pieces, scores, Trie.build({pieces[i]: i for i in plain}), byte_ids)

    @cached_property
    def joined(self) -> np.ndarray:
        """Which bytes follow each other inside some piece; every other place is a boundary."""
        pairs = np.zeros((256, 256), dtype=bool)
        for piece in self.pieces:
            pairs[list(piece[:-1]), list(piece[1:])] = True
        return pairs

    def cuts(self, data: np.ndarray) -> np.ndarray:
        found = np.zeros(len(data), dtype=bool)
        found[1:] = ~self.joined[data[:-1], data[1:]]
        return found

    def _split(self, words: np.ndarray) -> list[bytes]:
        """The best pieces of words of one length (a row of bytes each), all found together."""
        count, length = words.shape
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        came, piece = np.zeros((2, length + 1, count), dtype=np.int64)
        base, parent, value = self.trie.base, self.trie.parent, self.trie.value
        for start in range(length):
            total = best[start] + BYTE_SCORE
            better = total > best[start + 1]
            best[start + 1][better], came[start + 1][better] = total[better], start
            piece[start + 1][better] = self.byte_ids[words[better, start]]
            alive, state = np.arange(count), np.zeros(count, dtype=np.int64)
            for end in range(start + 1, length + 1):
                after = base[state] + words[alive, end - 1]
                goes = parent[after] == state
                alive, state = alive[goes], after[goes]
                if not len(alive):
                    break
                ids = value[state]
                total = np.where(ids >= 0, best[start, alive] + self.scores[ids], -np.inf)
                better = total > best[end, alive]
                rows = alive[better]
                best[end, rows], came[end, rows], piece[end, rows] = total[better], start, ids[better]
        ids, used = np.zeros((count, length), dtype="<u4"), np.zeros(count, dtype=np.int64)
        at, rows = np.full(count, length), np.arange(count)
        while len(rows):
            used[rows] += 1
            ids[rows, length - used[rows]] = piece[at[rows], rows]
            at[rows] = came[at[rows], rows]
            rows = rows[at[rows] > 0]
        return [row[length - n:].tobytes() for row, n in zip(ids, used.tolist(), strict=True)]

    def split_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        out: list[bytes] = [b""] * len(words)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length).tolist()
            table = np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(-1, length)
            for i, ids in zip(rows, self._split(table), strict=True):
                out[i] = ids
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids))[1:].decode(errors="replace")


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``(doc_id, ids)``: the piece ids of each whole text.

    As in SentencePiece, a space is put before the text. A null text has null ids; an empty one has
    the piece of that space.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(model.cuts, model.split_words)
        for batch in batches:
            texts = pc.binary_join_element_wise("", batch.column(1), " ")
            for block in spans.blocks(texts):
                found = known.encode(block)
                flat = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
                edges = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                missing = texts.slice(block.first, len(block)).is_null()
                ids = pa.ListArray.from_arrays(pa.array(edges), flat, mask=missing)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with ``text``, the text that its ``ids`` stand for; null for null ids."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: model.decode(i.tolist()), na_action="ignore")

    return encoded.withColumn("text", decode("ids"))
