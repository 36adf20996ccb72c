"""A language model over classes of words, trained and applied with Spark.

Words that occur in similar surroundings are put into one class by exchange: each
word moves to the class that makes the text likeliest (Brown et al., 1992; Martin
et al., 1998), with all words judged at once against the classes of the last round
(Uszkoreit and Brants, 2008).  A text's probability is that of its sequence of
classes, times that of each word within its class.

Words are 64-bit hashes.  The most frequent ones are clustered; the others share
classes by their last letters, so that a word never seen has a class too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.words import scramble, text_chunks, words_of
from bizlens.session import job_dir

CLASSES = 64
ENDINGS = 32
ALL_CLASSES = CLASSES + ENDINGS + 1
#: Codes of clustered words, endings and the end of a text fit into 15 bits.
CLUSTERED = 2 ** 15 - ENDINGS - 1
END = CLUSTERED + ENDINGS
#: Counts of at most this many words are sent to all tasks; those of rarer words are joined.
SENT = 2 ** 20
#: Rounds in which words change classes, after each has found one.
ROUNDS = 4
TOKENS_AT_ONCE = 2_000_000


class Vocabulary(NamedTuple):
    """Sorted hashes of frequent words with how often they occur and their codes; the ``rest`` stays a table."""

    words: np.ndarray
    times: np.ndarray
    codes: np.ndarray
    rest: DataFrame
    tokens: int
    distinct: int
    texts: int


class Model(NamedTuple):
    """Logarithms of the chances of each class after another one, and of what divides the counts of words in a class."""

    vocabulary: Vocabulary
    classes: np.ndarray
    transitions: np.ndarray
    divisors: np.ndarray


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, with A-Z as a-z, and each text's first word (and the end).

    The five lowest bits tell the last two letters.
    """
    words = words_of(texts, lower=True)
    last, before = (words.data[np.maximum(words.ends - back, 0)].astype(np.uint64) | np.uint64(32) for back in (1, 2))
    ending = (last * np.uint64(7) + np.where(words.ends - words.begins > 1, before, np.uint64(0))) % np.uint64(ENDINGS)
    return words.codes & ~np.uint64(ENDINGS - 1) | ending, words.texts


def _look_up(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``words`` among the ``known`` ones, and whether they are there."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return place, known[place] == words


def _coded(texts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Codes of all tokens, with the end of each text, and one more end at the start."""
    return np.concatenate([[END], np.insert(codes, texts[1:], END)])


def _gathered(batches: Iterator[pa.RecordBatch], of: Callable[[pa.Array], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values of ``of`` over many texts, with their counts."""
    held, size = [], 0
    for batch in batches:
        for start, stop in text_chunks(batch.column(0)):
            held.append(of(batch.column(0).slice(start, stop - start)))
            size += len(held[-1])
            if size >= TOKENS_AT_ONCE:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, n in _gathered(batches, lambda texts: _hashes(texts)[0]):
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _written(df: DataFrame) -> DataFrame:
    path = job_dir(df.sparkSession, "class-model")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def count_words(texts: DataFrame, clustered: int = CLUSTERED) -> Vocabulary:
    """Counts of all words in ``texts(text)``; those above a frequency that leaves at most ``SENT`` come to the driver.

    The end of a text counts as a token too.
    """
    counts = _written(texts.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    step = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("step")).collect()
    sizes = np.cumsum([r.words for r in steps])
    least = next((r.step + 1 for r, size in zip(steps, sizes) if size > SENT), 0)
    sent = counts.where(step >= least).toArrow()
    words, times = sent["word"].to_numpy().view(np.uint64), sent["n"].to_numpy()
    order = np.lexsort((words, -times))[:clustered]
    codes = (CLUSTERED + (words & np.uint64(ENDINGS - 1)).astype(np.int32)).astype(np.int32)
    codes[order] = np.arange(len(order))
    order = np.argsort(words)
    ends = texts.count()
    return Vocabulary(words[order], times[order], codes[order], counts.where(step < least), sum(r.n for r in steps) + ends,
                      int(sizes[-1] if len(sizes) else 0) + (ends > 0), ends)


def _packed(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Sorted keys of a word and a neighbour as one row per word."""
    words = keys >> 16
    starts = np.flatnonzero(np.diff(words, prepend=-1))
    ends = pa.array(np.append(starts, len(keys)).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(words[starts].astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array((keys & 0xFFFF).astype(np.uint16).view(np.int16))),
        pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int64)))], ["word", "neighbours", "times"])


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, neighbour and count of every entry.  A neighbour's lowest 15 bits are its code; one that precedes has the 16th bit too."""
    neighbours = batch.column("neighbours")
    row = np.repeat(np.arange(batch.num_rows), neighbours.value_lengths().to_numpy(zero_copy_only=False))
    return row, neighbours.flatten().to_numpy().view(np.uint16).astype(np.int64), batch.column("times").flatten().to_numpy()


def _count_neighbours(words: np.ndarray, codes: np.ndarray):
    def pairs(texts: pa.Array) -> np.ndarray:
        hashes, starts = _hashes(texts)
        place, known = _look_up(hashes, words)
        coded = _coded(starts, np.where(known, codes[place] if len(codes) else 0, CLUSTERED + (hashes & np.uint64(ENDINGS - 1)).astype(np.int64)))
        return (coded[:-1] << 15) + coded[1:]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, n in _gathered(batches, pairs):
            left, right = pair >> 15, pair & 0x7FFF
            keys = np.concatenate([(left << 16) + right, (right << 16) + 0x8000 + left])
            order = np.argsort(keys)
            yield _packed(keys[order], np.concatenate([n, n])[order])
    return count


def _merge_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per word from rows that are sorted by word."""
    keys, n = np.empty(0, np.int64), np.empty(0)
    for batch in batches:
        row, neighbours, times = _unpacked(batch)
        words = batch.column("word").to_numpy().astype(np.int64)
        keys, place = np.unique(np.concatenate([keys, (words[row] << 16) + neighbours]), return_inverse=True)
        n = np.bincount(place, np.concatenate([n, times]), len(keys))
        done = np.searchsorted(keys, words[-1] << 16) if len(words) else 0
        if done:
            yield _packed(keys[:done], n[:done])
            keys, n = keys[done:], n[done:]
    if len(keys):
        yield _packed(keys, n)


def _class_counts(batch: pa.RecordBatch, classes: np.ndarray) -> np.ndarray:
    """How often each class follows and precedes each word of the batch: rows x 2 x classes."""
    row, neighbours, times = _unpacked(batch)
    column = (2 * row + (neighbours >> 15)) * ALL_CLASSES + classes[neighbours & 0x7FFF]
    return np.bincount(column, times, 2 * batch.num_rows * ALL_CLASSES).reshape(-1, 2, ALL_CLASSES)


def class_pairs(neighbours: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ALL_CLASSES, ALL_CLASSES))
        for batch in batches:
            np.add.at(total, classes[batch.column("word").to_numpy()], _class_counts(batch, classes)[:, 0])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells].astype(np.int64))], ["cell", "n"])

    total = np.zeros(ALL_CLASSES ** 2)
    for r in neighbours.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total[r.cell] = r.n
    return total.reshape(ALL_CLASSES, ALL_CLASSES)


def _rise(n: np.ndarray, more: np.ndarray) -> np.ndarray:
    """How much ``n log n`` rises when ``more`` is added."""
    return more * np.log(np.maximum(n + more, 1)) + n * np.log1p(more / np.maximum(n, 1))


def best_classes(counts: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class in which each word makes the text likeliest, given how often every class follows and precedes it."""
    best, totals = np.empty(len(own), np.int64), pairs.sum(0)
    for start in range(0, len(own), 128):
        part, old = counts[start:start + 128], own[start:start + 128]
        rows = np.arange(len(old))
        times = part[:, 1].sum(1)
        gain = np.stack([np.concatenate([_rise(pairs[c], part[:, 0]), _rise(pairs[:, c], part[:, 1])], 1).sum(1) - 2 * _rise(totals[c], times)
                         for c in range(CLASSES)], 1)
        # A word's present class is judged without the word.
        at = np.flatnonzero(old < CLASSES)
        part, old, times = part[at], old[at], times[at]
        left = np.maximum(pairs[old] - part[:, 0], 0), np.maximum(pairs[:, old].T - part[:, 1], 0)
        gain[at, old] = (_rise(left[0], part[:, 0]).sum(1) + _rise(left[1], part[:, 1]).sum(1)
                         - 2 * _rise(np.maximum(totals[old] - times, 0), times))
        best[start:start + 128] = gain.argmax(1)
    return best


def likelihood(pairs: np.ndarray) -> float:
    """The part of the text's log-likelihood that depends on the classes."""
    logs = lambda n: (n * np.log(np.maximum(n, 1))).sum()
    return logs(pairs) - 2 * logs(pairs.sum(0))


def _move(neighbours: DataFrame, classes: np.ndarray, pairs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Classes after the ``chosen`` words have all moved to the best one at once."""
    def moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(chosen[batch.column("word").to_numpy()]))
            best = best_classes(_class_counts(batch, classes), classes[batch.column("word").to_numpy()], pairs)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(best)], ["word", "class"])
    moved, classes = neighbours.mapInArrow(moves, "word int, class long").toArrow(), classes.copy()
    classes[moved["word"].to_numpy()] = moved["class"].to_numpy()
    return classes


def exchange(neighbours: DataFrame, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all codes, and how often they follow each other.

    ``endings`` are those of the clustered words, the most frequent first.  The first words open a class each; the others join
    one in growing groups, and until then count as members of their ending's class.  Then half of the words at a
    time may change, as long as the text becomes likelier.
    """
    classes = np.concatenate([CLASSES + endings, np.zeros(CLUSTERED - len(endings), np.int64), np.arange(CLASSES, ALL_CLASSES)])
    settled, codes = min(CLASSES, len(endings)), np.arange(len(classes))
    classes[:settled] = np.arange(settled)
    pairs = class_pairs(neighbours, classes)
    while settled < len(endings):
        more = min(4 * settled, len(endings))
        classes = _move(neighbours, classes, pairs, (codes >= settled) & (codes < more))
        pairs, settled = class_pairs(neighbours, classes), more
    for turn in range(ROUNDS if settled else 0):
        moved = _move(neighbours, classes, pairs, (codes < settled) & (codes % 2 == turn % 2))
        after = class_pairs(neighbours, moved)
        if likelihood(after) > likelihood(pairs):
            classes, pairs = moved, after
    return classes, pairs


def train(texts: DataFrame, clustered: int = CLUSTERED) -> Model:
    """A model of ``texts(text)``; null texts count as empty ones.  Without texts, all classes are equally likely.

    The ``clustered`` most frequent words move between classes, at most ``CLUSTERED``.
    """
    vocabulary = count_words(texts, clustered)
    own = vocabulary.codes < CLUSTERED
    packed = texts.select("text").mapInArrow(_count_neighbours(vocabulary.words[own], vocabulary.codes[own]),
                                             "word int, neighbours array<short>, times array<long>")
    neighbours = _written(packed.repartition("word").sortWithinPartitions("word").mapInArrow(_merge_neighbours, packed.schema))
    endings = (vocabulary.words & np.uint64(ENDINGS - 1)).astype(np.int64)
    classes, pairs = exchange(neighbours, endings[own][np.argsort(vocabulary.codes[own])])
    totals = pairs.sum(0)
    overall = (totals + 1) / (totals.sum() + ALL_CLASSES)
    transitions = np.log10((pairs + overall) / (pairs.sum(1, keepdims=True) + 1))
    # Words outside the clusters count once more than seen, and each of their classes has room for one new word.
    rare = np.bincount(endings[~own], minlength=ENDINGS)
    ending = F.expr(f"word & {ENDINGS - 1}").alias("ending")
    for r in vocabulary.rest.groupBy(ending).count().collect():
        rare[r.ending] += r["count"]
    divisors = np.log10(np.maximum(totals, 1) + np.concatenate([np.zeros(CLASSES), np.where(totals[CLASSES:-1] > 0, rare + 1, 0), [0]]))
    return Model(vocabulary, classes, transitions, divisors)


def _score(model: Model):
    words, times, codes = model.vocabulary[:3]
    logs, more = np.log10(times), np.log10(times + 1)
    classes, transitions, divisors = model.classes, model.transitions, model.divisors

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                hashes, starts = _hashes(part.column("text"))
                place, known = _look_up(hashes, words)
                text, n = np.repeat(np.arange(stop - start), np.diff(starts)), stop - start
                own = np.where(known, codes[place] if len(codes) else 0, CLUSTERED + (hashes & np.uint64(ENDINGS - 1)).astype(np.int64))
                coded = classes[_coded(starts, own)]
                sums = lambda values: np.bincount(text, values, n)
                base = np.where(known, more[place] if len(words) else 0, 0)
                emitted = np.where(own < CLUSTERED, logs[place] if len(words) else 0, base) - divisors[classes[own]]
                ends = starts[1:] + np.arange(1, n + 1)
                steps = np.concatenate([[0], np.cumsum(transitions[coded[:-1], coded[1:]])])
                total = sums(emitted) + steps[ends] - steps[np.append(0, ends[:-1])]
                numbers = pa.StructArray.from_arrays(
                    [pa.array(np.diff(starts) + 1), pa.array(sums(known).astype(np.int64)), pa.array(sums(base)), pa.array(total)],
                    ["n_tokens", "n_known", "base_score", "score"])
                # One row with these numbers for each text, and one for each of its words whose count is still to come.
                order = np.lexsort((hashes[~known], text[~known]))
                rare, of = hashes[~known][order], text[~known][order]
                first = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]) | (of[1:] != of[:-1]))) if len(rare) else np.empty(0, np.int64)
                rows = pa.array(np.concatenate([np.arange(n), of[first]]))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(rows), part.column("copy").take(rows),
                    pa.array(np.concatenate([scramble(part.column("copy").to_numpy().view(np.uint64)), rare[first]]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(n, np.int64), np.diff(np.append(first, len(rare)))])),
                    pa.concat_arrays([numbers, pa.nulls(len(first), numbers.type)])], ["doc_id", "copy", "word", "times", "numbers"])
    return score


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each distinct ``doc_id`` and ``text`` of ``docs``.

    Tokens are the words, with A-Z as a-z, and the end of the text; ``n_known`` of them occur in the training texts.
    ``score`` is the decimal logarithm of the chance of the text under the model, and ``base_score`` that under
    independent words, each counted once more than seen.  A null text is an empty one.
    """
    vocabulary = model.vocabulary
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("copy", F.xxhash64("doc_id", "text"))
    numbers = "struct<n_tokens: long, n_known: long, base_score: double, score: double>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = rows.mapInArrow(_score(model), f"doc_id {kind}, copy long, word long, times long, numbers {numbers}")
    rows = rows.join(vocabulary.rest, "word", "left")
    late = F.coalesce(F.col("times") * F.log10(F.col("n") + 1), F.lit(0.0))
    sums = rows.groupBy("doc_id", "copy").agg(
        F.count("numbers").alias("copies"), F.sum("numbers.n_tokens").alias("n_tokens"),
        (F.sum("numbers.n_known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("numbers.base_score") + F.sum(late)).alias("base_score"), (F.sum("numbers.score") + F.sum(late)).alias("score"))
    # The end of each text is known if there were any training texts; repeated rows were added up.
    each = lambda name: F.col(name) / F.col("copies")
    ended = float(np.log10(vocabulary.texts + 1))
    return sums.select(
        "doc_id", each("n_tokens").cast("long").alias("n_tokens"), (each("n_known") + int(vocabulary.texts > 0)).cast("long").alias("n_known"),
        (each("base_score") + ended - each("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
        each("score").alias("score"))
