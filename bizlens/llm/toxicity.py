"""Toxicity of documents by a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two vectors is
the weight of the pair.  Terms that matter only together, such as an insult next
to a group, can so be told from either of them alone (Rendle, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import stored
from bizlens.llm.words import BREAKS, start_hashes, text_chunks, words_of

TERMS = 1024
#: Terms chosen for what they tell together with another one, and the most frequent terms, among which these are sought.
PAIR_TERMS = 512
COMMON = 3072
STEMS = (4, 5, 6)
FACTORS = 4
LEAST_DOCUMENTS = 8


class Machine(NamedTuple):
    """Sorted term hashes with their weights and factors, and the constant."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    constant: float


def active_terms(texts: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and term of every distinct term of each text: its hash or, given ``terms``, its place among them.

    Terms are the words and, for inflected forms, the first letters of longer words.
    """
    words = words_of(texts, lower=True, breaks=BREAKS)
    text = np.repeat(np.arange(len(texts)), np.diff(words.texts))
    starts = [start_hashes(words, length) for length in STEMS]
    codes = np.concatenate([words.codes, *[s[1] for s in starts]])
    text = np.concatenate([text, *[text[s[0]] for s in starts]])
    if terms is not None:
        place = np.searchsorted(terms, codes)
        place[place == len(terms)] = 0
        known = terms[place] == codes if len(terms) else np.zeros(len(codes), bool)
        text, codes = text[known], place[known]
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (codes[1:] != codes[:-1])
    return text[new], codes[new]


def pair_evidence(texts: np.ndarray, places: np.ndarray, label: np.ndarray, n: int) -> np.ndarray:
    """How much more unevenly the best pair of each of ``n`` terms is spread over the labels than either term alone."""
    both, positive = np.zeros((n, n), np.float32), np.zeros((n, n), np.float32)
    for start in range(0, len(label), 2048):
        labels = label[start:start + 2048]
        first, last = np.searchsorted(texts, [start, start + 2048])
        present = np.zeros((len(labels), n), np.float32)
        present[texts[first:last] - start, places[first:last]] = 1
        both += present.T @ present
        present = present[labels > 0]
        positive += present.T @ present

    def uneven(found, of):
        return np.where(of >= LEAST_DOCUMENTS, (found - of * np.float32(label.mean())) ** 2 / np.maximum(of, 1), 0)
    alone = uneven(positive.diagonal(), both.diagonal())
    return np.array([(uneven(positive[i], both[i]) - np.maximum(alone, alone[i])).max() for i in range(n)])


def raw_scores(texts: np.ndarray, places: np.ndarray, n: int, machine: Machine) -> np.ndarray:
    """Log-odds of ``n`` texts from the terms that are present in them."""
    linear = np.bincount(texts, machine.weights[places], n)
    pairs = np.zeros(n)
    for factor in machine.factors.T:
        pairs += np.bincount(texts, factor[places], n) ** 2 - np.bincount(texts, factor[places] ** 2, n)
    return machine.constant + linear + pairs / 2


def fit(texts: np.ndarray, places: np.ndarray, label: np.ndarray, terms: np.ndarray, steps: int = 300,
        decay: float = 5e-4, pair_decay: float = 1e-5, seed: int = 3) -> Machine:
    """Logistic loss with weight decay, minimised by Adam over all rows at once.

    The loss is a mean over all texts, so a pair found in few of them is only learnt if ``pair_decay`` is far below
    their share.
    """
    def by_text(values: np.ndarray) -> np.ndarray:
        """Sums over the terms present in each text, column by column."""
        return np.stack([np.bincount(texts, column[places], len(label)) for column in values.T], 1)

    def by_term(values: np.ndarray) -> np.ndarray:
        """Sums over the texts that hold each term, column by column."""
        return np.stack([np.bincount(places, column[texts], len(terms)) for column in values.T], 1)

    rng = np.random.default_rng(seed)
    values = [np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), FACTORS)),
              np.array([np.log((label.mean() + 1e-3) / (1 - label.mean() + 1e-3))])]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        weights, factors, constant = values
        totals = by_text(np.column_stack([weights - (factors ** 2).sum(1) / 2, factors]))
        sums = totals[:, 1:]
        raw = constant + totals[:, 0] + (sums ** 2).sum(1) / 2
        error = (1 / (1 + np.exp(-np.clip(raw, -60, 60))) - label) / len(label)
        slopes = by_term(np.column_stack([error, error[:, None] * sums]))
        slopes = [slopes[:, 0] + decay * weights, slopes[:, 1:] - slopes[:, :1] * factors + pair_decay * factors,
                  error.sum(keepdims=True)]
        for value, slope, (mean, square) in zip(values, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Machine(terms, values[0], values[1], float(values[2][0]))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_chunks(batch.column(0)):
            texts, codes = active_terms(batch.column(0).slice(start, stop - start))
            labels = batch.column(1).to_numpy()[start:stop]
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(labels[texts])], ["term", "label"])


def _places(terms: np.ndarray):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunks(batch.column(0)):
                n = stop - start
                texts, found = active_terms(batch.column(0).slice(start, n), terms)
                lists = np.split(found.astype(np.int16), np.searchsorted(texts, np.arange(1, n)))
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int16())), batch.column(1).slice(start, n)], ["places", "label"])
    return places


def _fit(terms: np.ndarray, alone: np.ndarray):
    """Choose the terms that tell something in pairs besides those ``alone``, and fit the machine, inside one task."""
    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        lists, label = rows["places"].combine_chunks(), rows["label"].to_numpy()
        texts = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy(zero_copy_only=False))
        places = lists.flatten().to_numpy()
        chosen = alone.copy()
        chosen[np.argsort(-pair_evidence(texts, places, label, len(terms)), kind="stable")[:PAIR_TERMS]] = True
        known = chosen[places]
        machine = fit(texts[known], (np.cumsum(chosen) - 1)[places[known]], label, terms[chosen])
        yield pa.RecordBatch.from_arrays([
            pa.array(machine.terms.view(np.int64)), pa.array(machine.weights), pa.array(machine.factors.tolist(), pa.list_(pa.float64())),
            pa.array(np.full(len(machine.terms), machine.constant))], ["term", "weight", "factors", "constant"])
    return fit_rows


def train(labelled: DataFrame) -> Machine:
    """Fit a machine to ``labelled(text, label)``, a bounded sample of labelled texts.

    The terms are those most unevenly spread over the labels, counted with Spark, and those that are so together with
    another term.  The latter are sought among the most frequent ones: a rare term that matters in a pair is uneven by
    itself.  One task fits the machine to the places of these terms in the sample; only the machine comes to the driver.
    Of equal texts the highest label counts.  Without rows or useful terms, the score is constant.
    """
    labelled = stored(labelled.groupBy("text").agg(F.max("label").alias("label")))
    n, positive = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = positive / max(n, 1)
    counts = stored(labelled.mapInArrow(_terms, "term long, label double").groupBy("term").agg(
        F.count("*").alias("n"), F.sum("label").alias("positive")).where(F.col("n") >= LEAST_DOCUMENTS))
    uneven = F.pow(F.col("positive") - F.col("n") * share, 2) / F.col("n")
    alone, common = ([r.term for r in counts.orderBy(order.desc(), "term").limit(most).collect()]
                     for order, most in ((uneven, TERMS), (F.col("n"), COMMON)))
    terms = np.unique(np.array(alone + common, np.int64).view(np.uint64))
    if not len(terms) or not 0 < share < 1:
        return Machine(terms, np.zeros(len(terms)), np.zeros((len(terms), FACTORS)), np.log((positive + 0.1) / (n - positive + 0.9)))
    rows = labelled.mapInArrow(_places(terms), "places array<short>, label double")
    # Sorted, so that sums don't depend on how the rows were spread.
    fitted = rows.repartition(1).sortWithinPartitions("places", "label").mapInArrow(
        _fit(terms, np.isin(terms, np.array(alone, np.int64).view(np.uint64))),
        "term long, weight double, factors array<double>, constant double").toArrow()
    return Machine(fitted["term"].to_numpy().view(np.uint64), fitted["weight"].to_numpy(), np.array(fitted["factors"].to_pylist()),
                   fitted["constant"][0].as_py())


def _score(machine: Machine):
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in text_chunks(texts):
                found = active_terms(texts.slice(start, stop - start), machine.terms)
                yield 1 / (1 + np.exp(-raw_scores(*found, stop - start, machine)))
    return score


def score_toxicity(docs: DataFrame, machine: Machine, column: str = "toxicity") -> DataFrame:
    """``docs`` with the chance that each whole ``text`` is toxic, 0 to 1.

    Null and empty texts get the score of a text without known terms.  All rows and columns are kept; a column
    with the new name is replaced.
    """
    names = [c for c in docs.columns if c != column]
    schema = docs.select(*names).withColumn(column, F.lit(0.0)).schema
    score = _score(machine)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.concatenate([np.empty(0), *score(iter([batch.column("text")]))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*names, column])
    return docs.select(*names).mapInArrow(scored, schema)
