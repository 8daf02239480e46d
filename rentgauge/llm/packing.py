"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only how many pieces there are of each length matters to the plan, and that table has one row per
length however large the corpus. Sets of pieces that provably fill a sequence at least as well as
any other choice for its longest piece (the dominance criterion of Martello and Toth) are fixed
first; best-fit decreasing packs what remains. Each piece then finds its place by its number among
the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgauge.llm import spans
from rentgauge.llm.bpe import token_ids
from rentgauge.llm.common import stage

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = PIECES + ", sequence_id bigint, offset bigint"
END_OF_TEXT = b"\0\0\0\0"

# What a group of equal sequences holds: (length, times) in order.
Pattern = tuple[tuple[int, int], ...]


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: whole sequences after a shorter first piece."""
    first = (total - 1) % capacity + 1
    return [(0, first), *((at, capacity) for at in range(first, total, capacity))]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """The pieces of every document with their length and the CRC-32 of their token ids.

    A document is its token ids and a final id 0, so null and empty texts have one token.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = token_ids(tokenizer_path)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for block in spans.blocks(batch.column(1)):
                rows = []
                for row, ids in enumerate(tokenizer.encode(block), block.first):
                    ids += END_OF_TEXT
                    rows += [(doc_ids[row], piece, start, length,
                              zlib.crc32(ids[4 * start:4 * (start + length)]))
                             for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, PIECES)


def _below(counts: np.ndarray, size: int) -> int:
    """The largest length up to ``size`` of which any pieces are left, or 0."""
    left = np.flatnonzero(counts[:size + 1])
    return int(left[-1]) if len(left) else 0


def _best_pair(counts: np.ndarray, room: int) -> int:
    """The largest sum of two remaining pieces that fits."""
    best = 0
    for a in np.flatnonzero(counts[:room + 1]).tolist():
        counts[a] -= 1
        b = _below(counts, room - a)
        counts[a] += 1
        if b:
            best = max(best, a + b)
    return best


def fix_dominant(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Take out of ``counts`` all sets that dominate every other choice for their longest piece."""
    fixed = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        while counts[size]:
            room = capacity - size
            counts[size] -= 1
            partner = _below(counts, room)
            few = np.flatnonzero(counts)[:3]
            smallest = np.repeat(few, np.minimum(counts[few], 3))[:3].tolist()
            # Alone, filled exactly, or too little room for two (or for two that beat the partner).
            dominant = (not partner or partner == room or sum(smallest[:2]) > room
                        or (len(smallest) < 3 or sum(smallest) > room)
                        and _best_pair(counts, room) <= partner)
            counts[size] += 1
            if not dominant:
                break
            if not partner:
                times, pattern = int(counts[size]), ((size, 1),)
            elif partner == size:
                times, pattern = int(counts[size]) // 2, ((size, 2),)
            else:
                times, pattern = int(min(counts[size], counts[partner])), ((size, 1), (partner, 1))
            for length, each in pattern:
                counts[length] -= each * times
            fixed.append((pattern, times))
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the least room.

    Equal pieces and equally filled sequences are handled together.
    """
    by_room: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            room = min((r for r, group in by_room.items() if r >= size and group), default=None)
            if room is None:
                room, pattern, copies = capacity, (), left
            else:
                pattern, copies = by_room[room].pop()
            each = min(room // size, left)
            filled = min(copies, left // each)
            by_room[room - each * size].append((pattern + ((size, each),), filled))
            left -= filled * each
            if copies > filled and pattern:
                by_room[room].append((pattern, copies - filled))
    return [entry for group in by_room.values() for entry in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """How many sequences of which lengths hold pieces with these counts by length."""
    table = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        table[length] = count
    return fix_dominant(table, capacity) + best_fit(table, capacity)


def _places(plan: list[tuple[Pattern, int]]) -> np.ndarray:
    """Rows ``(length, first number, times in a sequence, first sequence, offset)``, in order."""
    rows, taken, sequence = [], defaultdict(int), 0
    for pattern, copies in plan:
        offset = 0
        for length, times in pattern:
            rows.append((length, taken[length], times, sequence, offset))
            taken[length] += copies * times
            offset += length * times
        sequence += copies
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame, per_part: int = 20_000) -> DataFrame:
    """``pieces`` with ``number``, counting the pieces of each length from 0.

    Numbers are dealt within hashed parts of about ``per_part`` rows, which start where the parts
    before them end, so a length that most pieces share is not numbered by one task.
    """
    parts = max(64, pieces.count() // per_part)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = (Window.partitionBy("length").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    firsts = (dealt.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (dealt.withColumn("number", F.row_number().over(inside) - 1)
            .join(firsts, ["length", "part"])
            .withColumn("number", F.col("number") + F.col("first")))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Only documents longer than ``capacity`` tokens are cut. Rows that repeat an id are packed as
    documents of their own; without rows there are no sequences.
    """
    pieces = stage(token_pieces(docs, tokenizer_path, capacity), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))
    keys = (places[:, 0] << 44) + places[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, number = frame["length"].to_numpy(), frame.pop("number").to_numpy()
            _, first, times, sequence, offset = places[
                np.searchsorted(keys, (length << 44) + number, side="right") - 1].T
            yield frame.assign(sequence_id=sequence + (number - first) // times,
                               offset=offset + (number - first) % times * length)

    return (_numbered(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "number")
            .mapInPandas(place, PLACED))
