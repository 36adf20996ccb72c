"""Near-duplicate documents by min-max hashing of word shingles, confirmed on the full shingle sets.

Both the smallest and the largest hash of a set under each permutation go into
its signature, so half as many permutations are evaluated (Ji et al., 2013).
Documents with equal sets form one class, and only classes are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.components import connected_components
from bizlens.llm.storage import stored
from bizlens.llm.words import run_hashes, text_chunks, words_of

BAND_ROWS = 5
MISSED = 1e-5
BLOCK = 512


def band_count(percent: int) -> int:
    """An even number of bands with which a pair at the threshold is missed about once in 100,000 times."""
    return 2 * math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS) / 2)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; fewer words than ``length`` make one shingle."""
    words = words_of(texts, lower=True)
    runs, sets = run_hashes(words.codes, length), []
    for start, stop in zip(words.texts[:-1].tolist(), words.texts[1:].tolist()):
        if stop - start < length:
            sets.append(run_hashes(words.codes[start:stop], stop - start) if stop > start else runs[:0])
        else:
            sets.append(np.unique(runs[start:stop - length + 1]))
    return sets


def signatures(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One row of band hashes for each non-empty set: minima fill the first half, maxima the second."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    rng = np.random.default_rng(7)
    out = np.zeros((len(sets), bands), np.uint64)
    for band in range(bands // 2):
        for _ in range(BAND_ROWS):
            factor, shift = rng.integers(1, 2 ** 63, 2, np.uint64)
            permuted = values * (factor * np.uint64(2) + np.uint64(1)) + shift
            for at, best in ((band, np.minimum), (band + bands // 2, np.maximum)):
                out[:, at] = out[:, at] * np.uint64(0x9E3779B97F4A7C15) + (best.reduceat(permuted, starts) >> np.uint64(7))
    return out


def _describe(length: int, bands: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunks(batch.column(1)):
                part = batch.slice(start, stop - start)
                sets = shingle_sets(part.column(1), length)
                filled = [i for i, s in enumerate(sets) if len(s)]
                found: list = [None] * len(sets)
                if filled:
                    for i, row in zip(filled, signatures([sets[i] for i in filled], bands).view(np.int64)):
                        found[i] = row
                same = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()),
                     pa.array(found, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "bands"])
    return describe


def _sets(length: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunks(batch.column(1)):
                part = batch.slice(start, stop - start)
                found = [s.view(np.int64) for s in shingle_sets(part.column(1), length)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])
    return sets


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of ``left`` with all sets of ``right``."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 4096):
        some = common[start:start + 4096]

        def table(sets):
            out = np.zeros((len(sets), len(some)), np.float32)
            for row, values in zip(out, sets):
                at = np.searchsorted(some, values)
                at[at == len(some)] = 0
                row[at[some[at] == values]] = 1
            return out
        counts += table(left) @ table(right).T
    return counts


def _compare_block(percent: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        sets = [np.asarray(s) for s in group["shingles"]]
        ids, known = group["id"].to_numpy(), group["known"].to_numpy()
        sizes = np.array([len(s) for s in sets], np.float64)
        found = []
        for a in range(0, len(sets), 128):
            shared = shared_counts(sets[a:a + 128], sets)
            near = 100.0 * shared >= percent * (sizes[a:a + 128, None] + sizes - shared)
            near &= known[a:a + 128, None] != known
            i, j = np.nonzero(near)
            found.append(np.stack([ids[a + i], ids[j], known[a + i], known[j]], 1))
        links = pd.DataFrame(np.concatenate(found), columns=["node", "other", "of_node", "of_other"])
        # One link between two known components is enough.
        return links[links.node > links.other].drop_duplicates(["of_node", "of_other"])[["node", "other"]]
    return compare


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``length``-word shingles overlap by ``percent`` per cent or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``: the group is
    named by its smallest id, whose row is the one kept.  Null texts and texts without words have no shingles and
    stay alone; texts with fewer words than ``length`` have one.  Repeated rows are repeated in the result.  Other
    columns are ignored; an empty table gives an empty result.

    Every band in which several classes agree first compares each of them with the smallest id only, which
    settles most groups.  Bands whose members are still in different groups are then compared in full, in blocks of
    bounded size spread over the cluster; they return links between groups, never all pairs.
    """
    bands = band_count(percent)
    described = stored(docs.select("doc_id", "text").mapInArrow(
        _describe(length, bands), "doc_id long, n_shingles long, same binary, bands array<long>"))
    classes = stored(described.where("n_shingles > 0").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")))
    seats = classes.select("id", F.posexplode("bands").alias("band", "value"))
    shared = (seats.groupBy("band", "value").agg(F.min("id").alias("centre"), F.count("*").alias("members"))
              .where("members > 1"))
    seats = stored(seats.join(shared, ["band", "value"]))
    wanted = seats.select("id").distinct()
    sets = stored(docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id").mapInArrow(
        _sets(length), "id long, shingles array<long>").dropDuplicates(["id"]))

    pairs = seats.where("id <> centre").select("id", "centre").distinct()
    both = (pairs.join(sets, "id")
            .join(sets.select(F.col("id").alias("centre"), F.col("shingles").alias("others")), "centre"))
    overlap = F.size(F.array_intersect("shingles", "others"))
    together = F.size("shingles") + F.size("others") - overlap
    links = stored(both.where(100 * overlap >= percent * together).select(F.col("id").alias("node"), F.col("centre").alias("other")))
    known = connected_components(links)

    labelled = seats.join(known.select(F.col("node").alias("id"), "component"), "id", "left").withColumn(
        "known", F.coalesce("component", "id"))
    # Two members have been compared already; of more, only bands that still span several groups are left.
    unsettled = labelled.where("members > 2").groupBy("band", "value").agg(
        F.min("known").alias("low"), F.max("known").alias("high")).where("low < high")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    members = (labelled.join(unsettled, ["band", "value"])
               .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
               .withColumn("against", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("band", "value", F.least("block", "against").alias("i"), F.greatest("block", "against").alias("j"), "id", "known"))
    more = members.join(sets, "id").groupBy("band", "value", "i", "j").applyInPandas(_compare_block(percent), "node long, other long")
    groups = connected_components(links.unionByName(more))

    ids = classes.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "same", F.coalesce("component", "id").alias("component_id"))
    result = described.drop("bands").join(ids, "same", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
