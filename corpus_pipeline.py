"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again for the next one.  All but the last return
documents with their original columns, whatever their names.  Null and empty texts
are ordinary documents: they are not toxic, near duplicates of nothing, hold no
secrets and have no words or tokens.  Without documents every stage returns none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import bpe, mixing, near_duplicates, sampling, secrets, toxicity
from bizlens.session import job_dir, stored
from bizlens.sources.tables import read_table

TRAINING_ROWS = 20_000
TOXIC = 0.3


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a factorization machine, fitted to the labelled ones, does not find toxic.

    Repeated rows share their fate.
    """
    labelled = sampling.training_rows(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                                      read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]), "toxic", TRAINING_ROWS, 4, 2)
    score = _unused("toxicity", docs)
    scored = toxicity.score_toxicity(docs, toxicity.train(labelled), score)
    return scored.where(F.col(score) < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group sharing 80 per cent of their five-word shingles.

    Of rows that repeat a ``doc_id`` one stays, that with the greatest text.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    repeated = stored(groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("kept").alias("kept")).where("rows > 1 or not kept"))
    once = docs.join(repeated.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    if repeated.where("kept").isEmpty():
        return once
    whole = F.struct(*docs.columns)
    chosen = docs.join(repeated.where("kept").select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max_by(whole, F.struct("text", F.xxhash64(*docs.columns))).alias("row")).select("row.*")
    return once.unionByName(chosen)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with likely credentials masked and ``n_chars``, if there, brought up to date."""
    masked = secrets.mask_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, so some appear twice and others not at all."""
    return mixing.mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, in decimal and joined by spaces."""
    encoded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the tables in between go to the cluster's shared folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
