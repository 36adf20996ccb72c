"""The class language model against plain counts, and on text whose words follow from their classes."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import class_model
from tests.llm.conftest import invented_texts


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


@pytest.mark.parametrize("sent,clustered", [(2 ** 20, class_model.CLUSTERED), (40, 20)])
def test_plain_scores_equal_counts(spark, odd_documents, monkeypatch, sent, clustered):
    monkeypatch.setattr(class_model, "SENT", sent)
    training = odd_documents.where("doc_id % 4 <> 1")
    model = class_model.train(training, clustered)
    counts = Counter(t for r in training.collect() for t in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (n, v) and len(model.vocabulary.words) <= sent
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    found = class_model.score_texts(odd_documents.withColumn("word", F.lit("x")), model).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(t in counts for t in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert r.score < 0


def test_classes_tell_what_may_follow(spark):
    # Nouns, verbs and articles made up for the test follow each other strictly, so a third of the words is possible next.
    rng = random.Random(4)
    kinds = [[f"{kind}{i}" for i in range(40)] for kind in ("noun", "verb", "art")]
    texts = [" ".join(rng.choice(kinds[i % 3]) for i in range(60)) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = class_model.train(table.where("doc_id < 250"))
    scored = class_model.score_texts(table.where("doc_id >= 250"), model).collect()
    gain = sum(r.score - r.base_score for r in scored) / sum(r.n_tokens for r in scored)
    assert gain > 0.9 * math.log10(3)
    assert np.allclose((10 ** model.transitions).sum(1), 1)


def test_chances_add_up_to_one(spark):
    # All texts of one word: the chances of the known words, and one unknown word for each ending, sum to at most one.
    texts = invented_texts(50)
    model = class_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = sorted({t for text in texts for t in tokens(text) if t})
    single = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "doc_id long, text string")
    ends = 10 ** (model.transitions[model.classes[class_model.END], model.classes[class_model.END]])
    assert 0 < sum(10 ** r.score for r in class_model.score_texts(single, model).collect()) + ends < 1 + 1e-9


def test_gain_of_a_move_equals_the_change_in_likelihood():
    rng = np.random.default_rng(1)
    f = lambda x: np.where(x > 0, x * np.log(np.maximum(x, 1)), 0)
    n, more = rng.integers(0, 50, 100).astype(float), rng.integers(0, 50, 100).astype(float)
    assert np.allclose(class_model._rise(n, more), f(n + more) - f(n))


def test_model_without_texts(spark, odd_documents, no_documents):
    model = class_model.train(no_documents)
    found = class_model.score_texts(odd_documents, model)
    assert found.where("n_known = 0 and base_score <= 0 and score < 0").count() == odd_documents.dropDuplicates().count()
    assert class_model.score_texts(no_documents, class_model.train(odd_documents)).count() == 0
