"""Document search over a text corpus (``documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators.text import regex_filter
from bizlens.sources.tables import read_table

LICENSE_PATTERN = r"(?i)\blicen[cs]e[ds]?\b"


def documents_regex_filter(spark: SparkSession, tables_dir: str, pattern: str = LICENSE_PATTERN) -> DataFrame:
    """Documents whose full text matches ``pattern``, with the first match and the match count."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "lang", "text"])
    return regex_filter(docs, "text", pattern, ["doc_id", "lang"])


DOCUMENTS_REGEX_FILTER_SQL = r"""
SELECT doc_id, lang, regexp_extract(text, '(?i)\blicen[cs]e[ds]?\b', 0) AS first_match,
       CAST(len(regexp_extract_all(text, '(?i)\blicen[cs]e[ds]?\b', 0)) AS BIGINT) AS matches
FROM documents WHERE regexp_matches(text, '(?i)\blicen[cs]e[ds]?\b')
"""
