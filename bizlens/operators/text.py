"""Text: word extraction, lemma vocabularies, first-category labelling and regex search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.relational import has_few_rows, join_lookup

WORD_PATTERN = r"\p{L}+"


def words(text_col: str) -> F.Column:
    """Maximal runs of Unicode letters, lower-cased, in text order."""
    # Lowering first could split a word: a dotted capital I becomes a letter and a combining mark.
    return F.transform(F.regexp_extract_all(F.col(text_col), F.lit(WORD_PATTERN), 0), F.lower)


def _lemmas(df: DataFrame, key: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """``(key, pos, lemma)`` for every word occurrence; the lexicon maps ``form`` to ``lemma``,
    unknown forms are their own lemma.  The lexicon is broadcast when its row count allows."""
    occ = df.select(key, F.posexplode(words(text_col)).alias("pos", "form"))
    lex = lexicon.select(F.col("form"), F.col("lemma").alias("_lemma"))
    return join_lookup(occ, lex, "form").select(key, "pos", F.coalesce("_lemma", "form").alias("lemma"))


def lemma_vocabulary(df: DataFrame, key: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Distinct lemmas over all texts: ``lemma, occurrences, texts`` (texts = rows containing it)."""
    occ = _lemmas(df, key, text_col, lexicon)
    per_text = occ.groupBy("lemma", key).agg(F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy("lemma").agg(F.sum("_n").cast("long").alias("occurrences"),
                                         F.count(F.lit(1)).cast("long").alias("texts"))


def categorize_text(df: DataFrame, key: str, text_col: str, lexicon: DataFrame, categories: DataFrame) -> DataFrame:
    """Category of the first word (in text order) whose lemma has one; null when none does.

    Work is done once per distinct text and joined back to the rows, so
    repeated texts cost nothing extra and the same text always gets the same
    category.
    """
    texts = df.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    occ = _lemmas(texts, "_text", "_text", lexicon)
    cats = categories.select("lemma", "category")
    first = join_lookup(occ, cats, "lemma", how="inner").groupBy("_text").agg(
        F.min_by("category", "pos").alias("category"))
    labelled = first.select("_text", "category")
    if has_few_rows(texts, 100_000):  # a frequent text is then not shuffled to one task
        labelled = F.broadcast(labelled)
    return df.join(labelled, df[text_col].eqNullSafe(labelled["_text"]), how="left").select(key, "category")


def regex_filter(df: DataFrame, text_col: str, pattern: str, keep: list[str]) -> DataFrame:
    """Rows whose text matches ``pattern``, with the first match and the number of non-overlapping matches."""
    hit = df.where(F.col(text_col).rlike(pattern))
    return hit.select(*keep, F.regexp_extract(F.col(text_col), pattern, 0).alias("first_match"),
                      F.size(F.regexp_extract_all(F.col(text_col), F.lit(pattern), 0)).cast("long").alias("matches"))
