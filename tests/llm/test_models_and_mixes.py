"""Classifiers on held-out rows, source mixes, and groups of vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import mixing, quality, toxicity, vectors
from bizlens.llm.sampling import training_rows
from tests.llm.conftest import document, invented_texts


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; an insult makes them toxic, and symbols after many words make them poor."""
    rng = random.Random(4)
    rows = []
    for i, text in enumerate(invented_texts(900, seed=2)):
        toxic, poor = i % 4 == 0, i % 5 == 0
        words = text.split() + ["grumbleface"] * toxic
        rng.shuffle(words)
        rows.append((i, (" ### " if poor else " ").join(words), int(toxic), int(not poor)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


def accuracy(scored, label, score):
    held_out = scored.where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1)
    return held_out.agg(F.avg((F.col(label) == (F.col(score) >= 0.5).cast("int")).cast("double"))).first()[0]


def test_toxicity_on_held_out_rows(labelled, odd_documents, no_documents):
    machine = toxicity.train(training_rows(labelled, labelled, "toxic", 10_000, 3, 1))
    assert accuracy(toxicity.score_toxicity(labelled, machine), "toxic", "toxicity") > 0.97
    odd = toxicity.score_toxicity(odd_documents, machine, "label")
    assert sorted(odd.columns) == sorted(odd_documents.columns) and odd.count() == odd_documents.count()
    assert odd.where("label is null or label < 0 or label > 1").count() == 0
    assert toxicity.score_toxicity(no_documents, machine).count() == 0


def test_factors_learn_a_pair_that_weights_miss():
    # Toxic only if exactly one of two terms is there: no sum of weights can tell.
    rows = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 50)
    texts, places = np.nonzero(rows)
    label = (rows.sum(1) == 1).astype(float)
    machine = toxicity.fit(texts, places, label, np.arange(2, dtype=np.uint64), steps=800, decay=1e-4)
    assert ((toxicity.raw_scores(texts, places, len(rows), machine) > 0) == label).all()


def test_rare_pair_among_many_terms():
    # Two terms, each common and harmless alone, are toxic together in about 0.5% of the rows.
    rng = np.random.default_rng(5)
    rows = rng.random((8000, 300)) < 0.07
    rows[:, 2] = rng.random(8000) < 0.05
    pair = rows[:, 0] & rows[:, 1]
    texts, places = np.nonzero(rows)
    machine = toxicity.fit(texts, places, (pair | rows[:, 2]).astype(float), np.arange(300, dtype=np.uint64))
    toxic = toxicity.raw_scores(texts, places, len(rows), machine) > 0
    assert 0.003 < pair.mean() < 0.007 and toxic[pair].mean() > 0.9 and toxic[~pair & ~rows[:, 2]].mean() < 0.001
    assert machine.factors[0] @ machine.factors[1] > 1


def test_terms_that_matter_only_in_pairs_are_chosen(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TERMS", 20)
    monkeypatch.setattr(toxicity, "PAIR_TERMS", 10)
    rng = np.random.default_rng(1)
    words = np.array(["ka", "lo", *(f"w{i}" for i in range(60))])
    rows = rng.random((2000, len(words))) < 0.3
    rows[:, :2] = rng.random((2000, 2)) < 0.5
    # Toxic if exactly one of two words is there, so that each of them is as frequent in toxic texts as in others.
    table = spark.createDataFrame([(" ".join(words[r]), float(r[0] != r[1])) for r in rows], "text string, label double")
    machine = toxicity.train(table)
    scored = toxicity.score_toxicity(table, machine)
    assert scored.agg(F.avg(((F.col("toxicity") > 0.5) == (F.col("label") > 0.5)).cast("double"))).first()[0] > 0.95


def test_quality_on_held_out_rows(labelled, odd_documents, no_documents):
    tables = quality.train(training_rows(labelled, labelled, "quality", 10_000, 3, 1))
    assert accuracy(quality.score_quality(labelled.drop("quality"), tables).join(labelled.select("doc_id", F.col("quality").alias("good")), "doc_id"),
                    "good", "quality") > 0.95
    assert quality.score_quality(odd_documents, tables).where("quality between 0 and 1").count() == odd_documents.count()
    assert quality.score_quality(no_documents, tables).count() == 0


def test_models_without_labels(no_documents, odd_documents):
    empty = no_documents.select("text", "label")
    assert toxicity.score_toxicity(odd_documents, toxicity.train(empty)).count() == odd_documents.count()
    assert quality.score_quality(odd_documents, quality.train(empty)).count() == odd_documents.count()


def plain_targets(sizes, weights=(5, 2, 1)):
    """Targets by handing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), 1.5 * sum(sizes.values())
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 2 * sizes[s]) for s in free)
        target = {s: min(t, 2.0 * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < 2 * sizes[s]}
    return target


def test_mix_meets_targets(odd_documents, no_documents):
    mixed = mixing.mix_sources(odd_documents.withColumn("mix", F.lit(1)))
    rows = mixed.select("doc_id", "source", "mix.*").collect()
    assert len(rows) == odd_documents.count()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    expected = plain_targets(sizes)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.times * r["size"] for r in own) - expected[source]) <= max(r["size"] for r in own)
        assert len({r.times for r in own if r["size"]}) <= 2 and max(r.times for r in own) <= 2
    again = mixing.mix_sources(odd_documents.repartition(7)).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    copies = mixing.mixed_rows(odd_documents)
    assert copies.columns == odd_documents.columns and copies.count() == sum(r.times for r in rows)
    assert mixing.mix_sources(no_documents).count() == 0


@pytest.mark.parametrize("weight", [0.1, 0.4, 1.0])
def test_no_bin_of_keys_holds_many_documents(spark, weight):
    keys = spark.range(200_000).select(mixing.sampling_key(F.col("id"), F.lit(weight), 17).alias("key"))
    bins = keys.groupBy(mixing.key_bin(F.col("key")).alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    rows = bins.orderBy("bin").collect()
    assert max(r.n for r in rows) < 60 and all(a.high <= b.low for a, b in zip(rows, rows[1:]))


def test_chosen_documents_are_those_with_the_least_keys(spark):
    docs = spark.createDataFrame([document(i, "w " * (1 + i % 40), "abc"[min(i % 7, 2)]) for i in range(900)], "doc_id long, text string, lang string, "
                                 "source string, n_chars long, part int, size string, label double")
    keys = {r.doc_id: r.key for r in docs.select("doc_id", mixing.sampling_key(F.col("doc_id"), mixing.quality_weight(F.col("text")), 17).alias("key")).collect()}
    rows = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    for source in "abc":
        own = sorted((r for r in rows if r.source == source), key=lambda r: keys[r.doc_id])
        epochs, rest = divmod(own[0].target, own[0].source_size)
        total = 0
        for r in own:
            total += r["size"]
            assert r.times == epochs + (total - r["size"] / 2 <= rest)


def test_vector_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 40)
    monkeypatch.setattr(vectors, "CELL", 150)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 16))
    points = (centres[rng.integers(0, 60, 600)] + 0.22 * rng.normal(size=(600, 16))).astype(np.float32)
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)] + [(700, points[0].tolist(), 0), (701, (2 * points[0]).tolist(), 0)]
    odd = [(800, None, 0), (801, [0.0] * 16, 0), (802, [None] + [1.0] * 15, 0), (803, [float("nan")] * 16, 1), (804, points[0].tolist(), None),
           (805, [float("inf")] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(table.withColumn("id", F.lit("x"))).collect()}
    assert len(found) == len(rows + odd)
    units = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1)[:, None]
    near = (units @ units.T >= 0.93) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    truth = near.sum(1) - 1
    counts = np.array([found[r[0]].n_links for r in rows])
    assert (counts <= truth).all() and counts.sum() >= 0.97 * truth.sum() > 100
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)
    assert vectors.near_duplicate_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("cell", [500, 20_000])
def test_large_group_of_near_copies(spark, monkeypatch, cell):
    monkeypatch.setattr(vectors, "CELL", cell)
    sizes, components = [], vectors.connected_components
    monkeypatch.setattr(vectors, "connected_components", lambda links: sizes.append(links.count()) or components(links))
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 16))
    points[:2000] = points[0] + 0.2 * rng.normal(size=(2000, 16))
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    units = points / np.linalg.norm(points, axis=1)[:, None]
    truth = (units @ units.T >= 0.93).sum(1) - 1
    counts = np.array([found[i].n_links for i in range(3000)])
    assert (counts <= truth).all() and counts.sum() >= 0.99 * truth.sum() > 1_000_000
    assert len({found[i].component_id for i in range(2000) if counts[i]}) == 1
    assert sizes[0] < 50 * len(points)


def test_vectors_of_a_label_spread_over_its_own_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 200)
    rng = np.random.default_rng(5)
    labels = np.arange(3000) % 3
    # Each label keeps to a corner of its own, so that borders between labels would leave its vectors together.
    points = 1.5 * rng.normal(size=(3, 16))[labels] + rng.normal(size=(3000, 16))
    units = points / np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([(i, p.tolist(), f"label {k}") for i, (p, k) in enumerate(zip(points, labels))],
                                  "vec_id long, embedding array<double>, label string")
    distinct = table.selectExpr("label", "vec_id as id").join(
        spark.createDataFrame([(i, u.tolist()) for i, u in enumerate(units)], "id long, unit array<double>"), "id")
    cells = vectors.place(distinct, vectors.fit_forests(distinct)).groupBy("label", "tree", "cell", "part").count().collect()
    assert max(r["count"] for r in cells) <= 400 and all(r.part == -1 for r in cells)
    found = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(table).collect()}
    truth = ((units @ units.T >= 0.93) & np.equal.outer(labels, labels)).sum(1) - 1
    assert all(found[i] <= n for i, n in enumerate(truth)) and sum(found.values()) >= 0.95 * truth.sum() > 100
