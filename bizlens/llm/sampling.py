"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int, held_out: int) -> DataFrame:
    """``text, label`` of about ``rows`` labelled documents outside the held-out fold, chosen by a hash of the id."""
    wanted = labels.where(F.col(label).isNotNull() & (fold(F.col("doc_id"), folds) != held_out)).select(
        "doc_id", F.col(label).cast("double").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(wanted.count(), 1))
    wanted = wanted.where(F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most about ``rows`` ids and labels, whatever the size of the tables.
    return docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select("text", "label")
