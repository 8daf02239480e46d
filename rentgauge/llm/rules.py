"""Quality rules: a decision list of threshold conditions learned from text statistics.

Sequential covering grows one rule at a time on part of the labelled documents, by adding the
threshold that gains most, and prunes it on the rest. A rule that is not precise enough there
ends the search, so good documents are kept in doubt. The rules become one ordered Spark
conditional expression, readable and cheap to apply to any number of rows.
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

WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
              "n_marks")
SCHEMA = "doc_id bigint, " + ", ".join(f"{s} bigint" for s in STATISTICS)

# What rules test: these statistics per word, so that long and short texts compare.
FEATURES = {
    "mean_word_length": "word_chars",
    "symbols_per_word": "n_symbols",
    "repeated_lines_per_word": "n_dup_lines",
    "repeated_word_share": "n_repeat_words",
    "capitals_per_word": "n_capitals",
    "marks_per_word": "n_marks",
}


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _MARKS = _bytes("#*$%&|<>"), _bytes("!?")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which entries occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated


def block_statistics(block: spans.Block) -> dict[str, np.ndarray]:
    """The statistics of each text of a block."""
    data, n = block.data, len(block)
    word = ~spans.WHITE[data]
    starts, ends = block.runs(word)
    rows = block.rows_of(starts)
    salt = lambda r: spans.mix(r.astype(np.uint64) + np.uint64(1))

    line_starts, line_ends = block.runs(data != 10)
    seen = np.concatenate([[0], np.cumsum(word)])
    full = seen[line_ends] > seen[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_rows = block.rows_of(line_starts)
    keys = spans.byte_hashes(block, line_starts, line_ends) ^ salt(line_rows)
    firsts = np.unique(keys, return_index=True)[1]

    at = np.arange(max(len(starts) - WINDOW + 1, 0))
    at = at[rows[at] == rows[at + WINDOW - 1]]
    windows = spans.hashes(spans.byte_hashes(block, starts, ends), at, at + WINDOW) ^ salt(rows[at])
    at = at[_repeats(windows)]
    covered = np.bincount(at, minlength=len(starts) + 1) - np.bincount(
        at + WINDOW, minlength=len(starts) + 1)[:len(starts) + 1]
    covered = np.cumsum(covered)[:len(starts)] > 0

    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": block.per_row(word & (data & 0xC0 != 0x80)),
        "n_symbols": block.per_row(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_rows, minlength=n) - np.bincount(line_rows[firsts], minlength=n),
        "n_repeat_words": np.bincount(rows[covered], minlength=n),
        "n_capitals": block.per_row(_CAPITALS[data]),
        "n_marks": block.per_row(_MARKS[data]),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text; a null text has no words.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words inside
    five-word windows that occur at least twice in the text, the first occurrence included.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in spans.blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first, len(block))
                found = block_statistics(block)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(found[s].astype(np.int64)) for s in STATISTICS)],
                    names=["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(measure, SCHEMA)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], size: int) -> np.ndarray:
    hit = np.ones(size, dtype=bool)
    for condition in rule:
        hit &= condition.holds(table)
    return hit


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the threshold of greatest information gain until only bad documents are left."""
    rule: Rule = ()
    hit = np.ones(len(bad), dtype=bool)
    while len(rule) < max_conditions and not bad[hit].all():
        p, n = bad[hit].sum(), (~bad[hit]).sum()
        best, best_gain = None, 1e-9
        for feature, values in table.items():
            levels = np.unique(np.quantile(values[hit], np.linspace(0, 1, 65)))
            for threshold in (levels[1:] + levels[:-1]) / 2:
                over = hit & (values > threshold)
                for above, inside in ((True, over), (False, hit & ~over)):
                    p1 = bad[inside].sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / inside.sum()) - np.log2(p / (p + n)))
                        if gain > best_gain:
                            best, best_gain = Condition(feature, above, float(threshold)), gain
        if best is None:
            break
        rule += (best,)
        hit &= best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9,
                max_conditions: int = 4, max_rules: int = 20) -> list[Rule]:
    """Rules that each cover bad documents, in the order found; none if nothing separates them."""
    grow = np.arange(len(bad)) % 3 != 0
    left = np.ones(len(bad), dtype=bool)
    rules: list[Rule] = []
    while len(rules) < max_rules and bad[left & grow].any():
        part = left & grow
        rule = _grow({f: v[part] for f, v in table.items()}, bad[part], max_conditions)
        best, best_worth = (), -1.0
        for size in range(1, len(rule) + 1):
            hit = _covers(rule[:size], table, len(bad)) & left & ~grow
            worth = (bad[hit].sum() - (~bad[hit]).sum()) / max(hit.sum(), 1)
            if worth > best_worth:
                best, best_worth = rule[:size], worth
        hit = _covers(best, table, len(bad)) & left
        if not best or not bad[hit & ~grow].any() or bad[hit].mean() < min_precision:
            break
        rules.append(best)
        left &= ~hit
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """True where no rule rejects: an ordered conditional over the feature columns."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        verdict = verdict.when(test, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Statistics of every document, whether it fails the base limits, and whether it is kept.

    Base limits: at least 10 words, and at most a fifth of them in repeated five-word windows. The
    learned rules judge what passes those. Learning uses at most ``max_labelled`` rows of
    ``labels`` (``quality`` 0 is bad); without labels, only the base limits decide. Every input row
    gives one row; null and empty texts fail the base limits.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = stage(text_statistics(docs), "text-statistics").withColumn("base_failed", failed)
    featured = stats.select("*", *(
        (F.col(statistic) / F.greatest("n_words", F.lit(1))).alias(name)
        for name, statistic in FEATURES.items()))
    sample = labelled_sample(labels, "quality", max_labelled)
    known = (featured.where("not base_failed").join(F.broadcast(sample), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
             .select("label", *FEATURES).toPandas())
    rules = learn_rules({f: known[f].to_numpy(float) for f in FEATURES},
                        known["label"].to_numpy() == 0) if len(known) else []
    return featured.select("doc_id", *STATISTICS, "base_failed",
                           (~F.col("base_failed") & rules_column(rules)).alias("kept"))
