"""The corpus jobs over stored tables: each reads ``<tables_dir>/<table>.parquet`` and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import (bpe, class_model, mixing, near_duplicates, order_minhash, passages, quality, sampling, secrets, toxicity, urls,
                         vectors)
from bizlens.sources.tables import from_rows, read_table

TRAINING_ROWS = 20_000
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may be used, by rules on their hosts and paths."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url"])
    judged = urls.judge_urls(pages, from_rows(spark, URL_RULES, "rule string, verdict string"))
    return judged.select("page_id", "judged.*")


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to a spliced copy and to the next document."""
    return order_minhash.fingerprint_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources share one and a half times the corpus."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    return mixing.mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.times") * F.col("mix.size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), 3, 85)


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when passages already found in an earlier document are cut."""
    cut = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])
    machine = toxicity.train(sampling.training_rows(docs, labels, "toxic", TRAINING_ROWS, 4, 2))
    return _scores(toxicity.score_toxicity(docs, machine, "score"), 4, 2, 0.3)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt from labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"])
    tables = quality.train(sampling.training_rows(docs, labels, "quality", TRAINING_ROWS, 3, 1))
    return _scores(quality.score_quality(docs, tables, "score"), 3, 1, 0.5)


def _scores(scored: DataFrame, folds: int, held_out: int, least: float) -> DataFrame:
    return scored.select("doc_id", (sampling.fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of equal label that point in nearly the same direction."""
    return vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"]))


def secret_spans(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Where the documents hold likely credentials."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), ranks_file)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(secrets.spelled("spans", *secrets.KINDS[:3]), 256).alias("base_sha256"),
                        secrets.spelled("spans", *secrets.KINDS).alias("spans"))


def token_ids(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded with the word-level vocabulary."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), vocabulary_file)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model learnt from six sevenths of them, and under plain word counts."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = sampling.fold(F.col("doc_id"), 7) == 2
    model = class_model.train(docs.where(~held_out))
    return class_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
