"""Quality of documents by an additive model of text statistics with pairwise interactions.

Shallow trees are boosted in turn over the statistics, so each one learns a
table of scores per bin; then trees over the most useful pairs learn what the
single tables leave (Lou et al., 2013).  Scoring adds up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.words import Words, hash_words, text_chunks, words_of

STATISTICS = ["words", "word_length", "symbols", "digits", "capitals", "stops", "distinct", "echoes", "commonest",
              "bare", "line_words", "repeated_lines", "short"]
BINS = 32
COARSE = 8
PAIRS = 8


class Tables(NamedTuple):
    """Bin limits per statistic, a score table per statistic and per pair, and the constant."""

    limits: list[np.ndarray]
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    constant: float


def _kinds(data: np.ndarray) -> dict[str, np.ndarray]:
    letters = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    digits = (data >= 48) & (data <= 57)
    return {"symbols": ~letters & ~digits & (data > 32), "digits": digits, "capitals": (data >= 65) & (data <= 90),
            "stops": data == 46, "letters": letters}


def _spread(codes: np.ndarray) -> tuple[float, float]:
    """Share of distinct values, and share of the most frequent one."""
    if not len(codes):
        return 1.0, 0.0
    counts = np.unique(codes, return_counts=True)[1]
    return len(counts) / len(codes), counts.max() / len(codes)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text."""
    words: Words = words_of(texts, lower=True)
    out = np.zeros((len(texts), len(STATISTICS)))
    if not len(texts):
        return out
    n = np.diff(words.texts)
    per_word = 1 / np.maximum(n, 1)
    text = np.repeat(np.arange(len(texts)), n)
    lengths = words.ends - words.begins
    total = lambda values, at=text: np.bincount(at, values, len(texts))
    n_bytes = np.maximum(total(lengths), 1)
    counted = {k: np.concatenate([[0], np.cumsum(v)]) for k, v in _kinds(words.data).items()}
    inside = {k: v[words.ends] - v[words.begins] for k, v in counted.items()}
    same = np.zeros(len(text))
    same[1:] = (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])
    lines, begins, _ = hash_words(words.data, True, np.arange(256) == 10)
    line_texts = np.clip(np.searchsorted(words.begins[np.minimum(words.texts[:-1], len(words.begins) - 1)], begins, "right") - 1, 0, None) \
        if len(words.begins) else np.zeros(len(begins), np.int64)
    n_lines = np.maximum(np.bincount(line_texts, minlength=len(texts)), 1)
    firsts = np.searchsorted(line_texts, np.arange(len(texts) + 1))
    spread = np.array([_spread(words.codes[a:b]) for a, b in zip(words.texts[:-1], words.texts[1:])])
    repeated = np.array([1 - _spread(lines[a:b])[0] for a, b in zip(firsts[:-1], firsts[1:])])
    columns = [np.log1p(n), n_bytes * per_word, *[total(inside[k]) / n_bytes for k in ("symbols", "digits", "capitals")],
               total(inside["stops"]) * per_word, spread[:, 0], total(same) * per_word, spread[:, 1],
               total(inside["letters"] == 0) * per_word, np.log1p(n / n_lines), repeated, total(lengths <= 3) * per_word]
    return np.stack(columns, 1)


def _best_step(slopes: np.ndarray, weights: np.ndarray, floor: float = 5.0) -> np.ndarray:
    """Values per bin of the tree with up to two cuts that lowers the loss most, found one cut after the other."""
    def cut(a: int, b: int) -> tuple[float, int]:
        left, held = np.cumsum(slopes[a:b])[:-1], np.cumsum(weights[a:b])[:-1]
        s, w = slopes[a:b].sum(), weights[a:b].sum()
        gain = left ** 2 / (held + floor) + (s - left) ** 2 / (w - held + floor) - s ** 2 / (w + floor)
        return (float(gain.max()), a + 1 + int(gain.argmax())) if len(gain) else (0.0, b)

    edges = [0, len(slopes)]
    for _ in range(2):
        gain, at = max(cut(a, b) for a, b in zip(edges, edges[1:]))
        if gain > 0:
            edges = sorted({*edges, at})
    step = np.zeros(len(slopes))
    for a, b in zip(edges, edges[1:]):
        step[a:b] = -slopes[a:b].sum() / (weights[a:b].sum() + floor)
    return step


def _best_quarters(slopes: np.ndarray, weights: np.ndarray, floor: float = 5.0) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a pair's bins into four quarters, one cut per statistic."""
    s, w = (np.pad(v, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for v in (slopes, weights))
    quarters = lambda v: np.stack([v[1:-1, 1:-1], v[1:-1, -1:] - v[1:-1, 1:-1], v[-1:, 1:-1] - v[1:-1, 1:-1],
                                   v[-1, -1] - v[1:-1, -1:] - v[-1:, 1:-1] + v[1:-1, 1:-1]])
    qs, qw = quarters(s), quarters(w)
    gain = (qs ** 2 / (qw + floor)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = -qs[:, i, j] / (qw[:, i, j] + floor)
    step = np.empty(slopes.shape)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = value
    return float(gain.max()), step


def fit(values: np.ndarray, label: np.ndarray, rounds: int = 200, rate: float = 0.15) -> Tables:
    """Boost single tables, then tables of the pairs with the largest first gain."""
    limits = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    bins = np.stack([np.searchsorted(cuts, v, "left") for cuts, v in zip(limits, values.T)], 1)
    constant = float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)))
    single = [np.zeros(len(cuts) + 1) for cuts in limits]
    raw = np.full(len(label), constant)

    def slopes_and_weights():
        chance = 1 / (1 + np.exp(-raw))
        return chance - label, chance * (1 - chance)

    for _ in range(rounds):
        for i, table in enumerate(single):
            slope, weight = slopes_and_weights()
            step = rate * _best_step(np.bincount(bins[:, i], slope, len(table)), np.bincount(bins[:, i], weight, len(table)))
            table += step
            raw += step[bins[:, i]]
    coarse = bins * COARSE // BINS
    cells = {(i, j): coarse[:, i] * COARSE + coarse[:, j] for i, j in combinations(range(values.shape[1]), 2)}

    def quarter(cell):
        slope, weight = slopes_and_weights()
        return _best_quarters(*[np.bincount(cell, v, COARSE ** 2).reshape(COARSE, COARSE) for v in (slope, weight)])

    chosen = sorted(cells, key=lambda pair: -quarter(cells[pair])[0])[:PAIRS]
    pairs = {pair: np.zeros((COARSE, COARSE)) for pair in chosen}
    for _ in range(rounds // 4):
        for pair, table in pairs.items():
            step = rate * quarter(cells[pair])[1]
            table += step
            raw += step.ravel()[cells[pair]]
    return Tables(limits, single, pairs, constant)


def predict(values: np.ndarray, tables: Tables) -> np.ndarray:
    """Chance of label 1 for rows of statistics: the logistic function of the sum of table entries."""
    bins = [np.searchsorted(cuts, v, "left") for cuts, v in zip(tables.limits, values.T)]
    raw = tables.constant + sum(table[b] for table, b in zip(tables.single, bins))
    for (i, j), table in tables.pairs.items():
        raw = raw + table[bins[i] * COARSE // BINS, bins[j] * COARSE // BINS]
    return 1 / (1 + np.exp(-raw))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_chunks(batch.column(0)):
            rows = statistics(batch.column(0).slice(start, stop - start))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1).slice(start, stop - start)],
                                             ["statistics", "label"])


def train(labelled: DataFrame) -> Tables:
    """Fit tables to ``labelled(text, label)``, a bounded sample; 13 numbers per text come to the driver."""
    rows = labelled.mapInArrow(_measure, "statistics array<double>, label double").orderBy("statistics", "label").toPandas()
    if not len(rows):
        return Tables([np.empty(0)] * len(STATISTICS), [np.zeros(1)] * len(STATISTICS), {}, 0.0)
    return fit(np.stack(rows["statistics"].to_list()), rows["label"].to_numpy())


def score_quality(docs: DataFrame, tables: Tables, column: str = "quality") -> DataFrame:
    """``docs`` with the chance that each whole ``text`` is good, 0 to 1.

    Null texts are judged as empty ones.  All rows and columns are kept; a column with the new name is replaced.
    """
    names = [c for c in docs.columns if c != column]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            values = [predict(statistics(texts.slice(a, b - a)), tables) for a, b in text_chunks(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *values]))], [*names, column])
    return docs.select(*names).mapInArrow(scored, docs.select(*names).withColumn(column, F.lit(0.0)).schema)
