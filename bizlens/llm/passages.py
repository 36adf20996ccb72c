"""Remove passages that repeat across documents, keeping the copy in the document with the smallest id.

A window is a run of words.  Consecutive windows that share their minimiser (the
smallest hash of the short word runs inside a window) form a super-k-mer: they
travel as one packed string to the minimiser's bucket, which holds every copy of
each of its windows.  Sorting the bucket shows where each window occurs first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import stored
from bizlens.llm.words import Words, hash_words, run_hashes, text_chunks, words_of

MINIMISER_WORDS = 3
BUCKET_CHARS = 6_000_000
SURVEYED_DOCUMENTS = 10_000
FREQUENT_SHARE = 0.002
FREQUENT_DOCUMENTS = 50
BATCH_BYTES = 8_000_000
BLOB_SCHEMA = "bucket int, blob binary"


class SuperKmers(NamedTuple):
    """First window (as a word number in its chunk), number of windows, minimiser, and text of every super-k-mer."""

    starts: np.ndarray
    counts: np.ndarray
    lowest: np.ndarray
    texts: np.ndarray


def super_kmers(words: Words, window: int) -> SuperKmers:
    short = min(MINIMISER_WORDS, window)
    lowest, covered = run_hashes(words.codes, short, seed=5), 1
    span = window - short + 1
    if len(lowest) < span:
        empty = np.empty(0, np.int64)
        return SuperKmers(empty, empty, np.empty(0, np.uint64), empty)
    while covered < span:
        step = min(covered, span - covered)
        lowest = np.minimum(lowest[:len(lowest) - step], lowest[step:])
        covered += step
    text = np.repeat(np.arange(len(words.texts) - 1), np.diff(words.texts))
    whole = text[:len(lowest)] == text[window - 1:]
    places = np.flatnonzero(whole)
    lowest, text = lowest[places], text[places]
    new = np.ones(len(places), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    return SuperKmers(places[heads], np.diff(np.append(heads, len(places))), lowest[heads], text[heads])


def _pack(window: int, buckets: int, frequent: np.ndarray):
    """Per some documents and bucket, one compressed blob: how many strings, their documents, first words, word counts, and words."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        parts: dict[int, list] = {}
        waiting = 0

        def sent():
            blobs = []
            for pieces in parts.values():
                numbers = np.concatenate([p[0] for p in pieces], 1)
                blobs.append(squeeze.compress(np.int64(numbers.shape[1]).tobytes() + numbers.tobytes()
                                              + b"\n".join([p[1] for p in pieces])))
            return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(blobs, pa.binary())], ["bucket", "blob"])

        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for start, stop in text_chunks(batch.column(1)):
                words = words_of(batch.column(1).slice(start, stop - start))
                found = super_kmers(words, window)
                bucket = (found.lowest % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                if len(frequent):
                    order = order[~np.isin(found.lowest[order], frequent)]
                if not len(order):
                    continue
                bucket, firsts, texts = bucket[order], found.starts[order], found.texts[order]
                lengths = found.counts[order] + window - 1
                numbers = np.stack([doc_ids[start + texts], firsts - words.texts[texts], lengths])
                data = words.data.tobytes()
                strings = [data[a:b] for a, b in zip(words.begins[firsts].tolist(), words.ends[firsts + lengths - 1].tolist())]
                cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
                for a, b in zip(cuts, cuts[1:]):
                    parts.setdefault(int(bucket[a]), []).append((numbers[:, a:b], b"\n".join(strings[a:b])))
                waiting += len(data)
                if waiting > BATCH_BYTES:
                    yield sent()
                    parts, waiting = {}, 0
        if parts:
            yield sent()
    return pack


def _repeats(doc_ids: np.ndarray, firsts: np.ndarray, keys: np.ndarray, window: int) -> pa.RecordBatch:
    """Word ranges covered by windows that also start in a document with a smaller id."""
    order = np.argsort(keys, kind="stable")
    keys, doc_ids, firsts = keys[order], doc_ids[order], firsts[order]
    heads = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1]) if len(keys) else np.empty(0, np.int64)
    owner = np.repeat(np.minimum.reduceat(doc_ids, heads), np.diff(np.append(heads, len(keys)))) if len(keys) else doc_ids
    later = doc_ids > owner
    return _ranges(doc_ids[later], firsts[later], window)


def _ranges(doc_ids: np.ndarray, firsts: np.ndarray, window: int) -> pa.RecordBatch:
    """Windows of the same document that touch or overlap, joined to ranges of words."""
    order = np.lexsort((firsts, doc_ids))
    doc_ids, firsts = doc_ids[order], firsts[order]
    breaks = np.flatnonzero((doc_ids[1:] != doc_ids[:-1]) | (firsts[1:] > firsts[:-1] + window)) + 1
    heads = np.concatenate([[0], breaks]) if len(doc_ids) else np.empty(0, np.int64)
    tails = np.append(breaks, len(doc_ids)) - 1 if len(doc_ids) else heads
    return pa.RecordBatch.from_arrays([pa.array(doc_ids[heads]), pa.array(firsts[heads]), pa.array(firsts[tails] + window)],
                                      ["doc_id", "first", "stop"])


def _find_repeats(window: int):
    def find(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand, found = zstandard.ZstdDecompressor(), []
        for batch in batches:
            for blob in batch.column("blob"):
                data = expand.decompress(blob.as_py())
                n = int(np.frombuffer(data, np.int64, 1)[0])
                doc_ids, firsts, lengths = np.frombuffer(data, np.int64, 3 * n, 8).reshape(3, n)
                keys = run_hashes(hash_words(np.frombuffer(data, np.uint8, offset=8 + 24 * n))[0], window, seed=9)
                # Only windows inside one string count, not those that reach into the next.
                counts = lengths - window + 1
                inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                found.append((np.repeat(doc_ids, counts), np.repeat(firsts, counts) + inner,
                              keys[np.repeat(np.cumsum(lengths) - lengths, counts) + inner]))
        yield _repeats(*map(np.concatenate, zip(*found)), window)
    return find


def _frequent_windows(window: int, frequent: np.ndarray):
    """Single windows of the frequent minimisers, as hashes."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for start, stop in text_chunks(batch.column(1)):
                words = words_of(batch.column(1).slice(start, stop - start))
                found = super_kmers(words, window)
                hot = np.isin(found.lowest, frequent)
                starts, counts, texts = found.starts[hot], found.counts[hot], found.texts[hot]
                at = np.repeat(starts, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                texts = np.repeat(texts, counts)
                keys = run_hashes(words.codes, window, seed=9)[at] if len(at) else np.empty(0, np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids[start + texts]), pa.array(at - words.texts[texts]),
                                                  pa.array(keys.view(np.int64))], ["doc_id", "first", "key"])
    return windows


def _common_windows(window: int, keys: np.ndarray, owners: np.ndarray):
    """Ranges covered by windows with one of the sorted ``keys`` that a smaller document owns."""
    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for start, stop in text_chunks(batch.column(1)):
                words = words_of(batch.column(1).slice(start, stop - start))
                found = run_hashes(words.codes, window, seed=9)
                text = np.searchsorted(words.texts, np.arange(len(found)), "right") - 1
                place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hit = (keys[place] == found) & (doc_ids[start + text] > owners[place]) & (
                    np.arange(len(found)) + window <= words.texts[text + 1])
                yield _ranges(doc_ids[start + text[hit]], (np.arange(len(found)) - words.texts[text])[hit], window)
    return common


def _minimisers(window: int):
    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunks(batch.column(0)):
                found = super_kmers(words_of(batch.column(0).slice(start, stop - start)), window)
                order = np.lexsort((found.texts, found.lowest))
                lowest, texts = found.lowest[order], found.texts[order]
                new = np.ones(len(order), bool)
                new[1:] = (lowest[1:] != lowest[:-1]) | (texts[1:] != texts[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(lowest[new].view(np.int64))], ["minimiser"])
    return minimisers


def repeated_ranges(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, first, stop``: word ranges covered by windows that also start in a document with a smaller id.

    Buckets are sized from the amount of text.  A survey of some documents names frequent minimisers, whose
    buckets would be too large; their windows are counted one by one instead, with partial sums on the map side.  Those
    in a large share of all documents are few (at most the windows of ``1 / FREQUENT_SHARE`` average documents), so
    every task gets a list of them.  The others are joined.  The survey decides only where windows are compared:
    all of them are, whatever it finds.
    """
    docs = docs.select("doc_id", "text")
    n_docs, n_chars = docs.agg(F.count("*"), F.sum(F.length("text"))).first()
    buckets = max(1, (n_chars or 0) // BUCKET_CHARS)
    share = min(1.0, SURVEYED_DOCUMENTS / max(n_docs, 1))
    surveyed = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < int(share * (1 << 20))).select("text")
    many = max(FREQUENT_DOCUMENTS, FREQUENT_SHARE * share * n_docs)
    # At most as many rows as there are minimisers in 1 / FREQUENT_SHARE average documents.
    frequent = np.sort(np.array([r.minimiser for r in surveyed.mapInArrow(_minimisers(window), "minimiser long")
                                 .groupBy("minimiser").count().where(F.col("count") >= many).collect()], np.int64).view(np.uint64))
    found = (docs.mapInArrow(_pack(window, buckets, frequent), BLOB_SCHEMA)
             .groupBy("bucket").applyInArrow(_find_repeats(window), "doc_id long, first long, stop long"))
    if not len(frequent):
        return found
    single = docs.mapInArrow(_frequent_windows(window, frequent), "doc_id long, first long, key long")
    owners = stored(single.groupBy("key").agg(F.min("doc_id").alias("owner"), F.count("*").alias("n")))
    often = max(FREQUENT_DOCUMENTS, FREQUENT_SHARE * n_docs)
    common = owners.where(F.col("n") >= often).select("key", "owner").toPandas()
    rare = owners.where((F.col("n") < often) & (F.col("n") > 1)).select("key", "owner")
    found = found.unionByName(single.join(rare, "key").where("doc_id > owner").select(
        "doc_id", "first", (F.col("first") + window).alias("stop")))
    if not len(common):
        return found
    keys, owner = common["key"].to_numpy().view(np.uint64), common["owner"].to_numpy()
    order = np.argsort(keys)
    return found.unionByName(docs.mapInArrow(_common_windows(window, keys[order], owner[order]), "doc_id long, first long, stop long"))


def covered(n_words: int, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n_words`` words lie in any of the ranges."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, firsts, 1)
    np.add.at(change, stops, -1)
    return np.cumsum(change[:-1]) > 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            totals, removed, texts = [], [], []
            for text, ranges in zip(part.column("text"), part.column("ranges")):
                words = (text.as_py() or "").encode().split()
                if ranges.is_valid and len(ranges):
                    flat = ranges.values
                    gone = covered(len(words), flat.field("first").to_numpy(), flat.field("stop").to_numpy())
                    texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]))
                    removed.append(int(gone.sum()))
                else:
                    texts.append(b" ".join(words))
                    removed.append(0)
                totals.append(len(words))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs(doc_id, text)``.

    Every word covered by a window of ``window`` words whose sequence also starts in a document with a smaller id
    is removed; the kept words are joined by one space.  Windows are judged on the input.  Null, empty and short
    texts lose nothing.  Rows that repeat an id count as one document for the others, and each loses the ranges found
    in any of them.  Other columns are ignored; an empty table gives an empty result.
    """
    ranges = repeated_ranges(docs, window).groupBy("doc_id").agg(F.collect_set(F.struct("first", "stop")).alias("ranges"))
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string")
