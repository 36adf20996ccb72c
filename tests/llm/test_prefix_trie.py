"""The tree of shared beginnings against a dictionary of all beginnings, and digests of long groups."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import prefix_trie
from bizlens.llm.digests import joined_digests

TURNS = "conv_id long, turn int, role string, text string"


def made_up_turns(n, seed=0):
    """Short chats made up for the test: many share beginnings, some are copies, one is long."""
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        texts = ["hi"] if conv % 3 == 0 else []
        texts += [rng.choice(["yes", "no  way", None, "", "tell me more"]) for _ in range(rng.choice([0, 1, 1, 2, 3, 6]))]
        texts += ["again and again"] * (300 if conv == 7 else 0)
        rows += [(conv * 7 % n, t if t else None, rng.choice(["user", "user", None]), text) for t, text in enumerate(texts)]
    return rows


def plain_trie(rows, ids):
    """Members of every beginning, gathered in a dictionary; ties cannot occur in the rows of these tests."""
    paths = {i: () for i in ids}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] or -1)):
        paths[conv] += ((role or "", text or ""),)
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    words = lambda path: len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
    saved = {p: (len(m) - 1) * words(p) for p, m in members.items()}
    children, leaves = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   ",".join(map(str, sorted(c for c in m if len(paths[c]) == len(p))))) for p, m in members.items())


def found_trie(turns, ids=None):
    trie = prefix_trie.prefix_trie(turns, ids)
    ends = {}
    for r in trie.ends.collect():
        ends.setdefault(bytes(r.node), []).append(r.conv_id)
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens, ",".join(map(str, sorted(ends.get(bytes(r.node), []))))) for r in trie.nodes.collect())


@pytest.mark.parametrize("batch", [3, 10_000])
def test_trie_equals_a_dictionary_of_beginnings(spark, batch):
    rows, ids = made_up_turns(200), range(210)
    turns = spark.createDataFrame(rows, TURNS).withColumn("node", F.lit("x")).repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = found_trie(turns, spark.range(210).withColumnRenamed("id", "conv_id"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == plain_trie(rows, ids)


def test_trie_of_odd_turns(spark):
    assert found_trie(spark.createDataFrame([], TURNS)) == []
    assert found_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,), (2,)], "conv_id long")) == [
        (2, 0, -1, 2, 0, 1, 0, "2,4")]
    # A repeated row is a turn of its own, and the order of tied turns doesn't depend on that of the rows.
    rows = [(1, 0, "user", "a b"), (1, 0, "user", "a b"), (1, 0, "user", "c"), (2, 0, "user", "c"), (2, 0, "user", "a b"), (2, 0, "user", "a b"),
            (None, 0, "user", "lost")]
    found = found_trie(spark.createDataFrame(rows, TURNS))
    assert found == found_trie(spark.createDataFrame(rows[::-1], TURNS))
    assert [r[:4] for r in found] == [(1, d, -1 if d == 0 else 1, 2) for d in range(4)] and found[0][6] == 5


def test_members_found_by_search_equal_a_scan():
    rng = np.random.default_rng(2)
    for n in (1, 2, 7, 64, 65):
        shared = rng.integers(0, 4, n)
        table, at, depth = prefix_trie.least_table(shared), np.repeat(np.arange(n), 5), np.tile(np.arange(5), n)
        first, last = prefix_trie.first_members(table, at, depth), prefix_trie.last_members(table, at, depth)
        for i, d, f, l in zip(at, depth, first, last):
            left = max([j for j in range(1, i + 1) if shared[j] < d], default=0)
            right = min([j for j in range(i + 1, n) if shared[j] < d], default=n) - 1
            assert (f, l) == (left, right)


def test_digests_of_joined_parts(spark):
    rows = [(k, i, f"{k}é{i}" if i % 7 else None) for k in range(5) for i in range(k * 400)]
    found = joined_digests(spark.createDataFrame(rows, "k long, i int, t string").repartition(6), "k", "i", F.col("t"), "\n").collect()
    assert {r.k: r.sha256 for r in found} == {
        k: hashlib.sha256("\n".join(t for j, _, t in rows if j == k and t).encode()).hexdigest() for k in range(1, 5)}
