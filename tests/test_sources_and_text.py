import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators.text import categorize_text, lemma_vocabulary, regex_filter
from bizlens.sources.files import read_delimited


def test_delimited_text_accepts_either_separator(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write("id,call_date,duration,user_id\n1_1,2025-01-02,1.5,1\n1_2\t2025-01-03\t0.0\t1\n")
    with open(os.path.join(d, "b.txt"), "w") as f:
        # Made-up rows for the test, one of them with an unreadable date.
        f.write("id\tcall_date\tduration\tuser_id\n2_1\tnot-a-date\t2.25,2\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("call_date", T.DateType()),
                           T.StructField("duration", T.DoubleType()), T.StructField("user_id", T.LongType())])
    got = sorted(tuple(r) for r in read_delimited(spark, d, schema).collect())
    assert got == [("1_1", dt.date(2025, 1, 2), 1.5, 1), ("1_2", dt.date(2025, 1, 3), 0.0, 1), ("2_1", None, 2.25, 2)]


def test_first_category_in_text_order(spark):
    texts = spark.createDataFrame([(1, "Gear and plates"), (2, "shiny PLATES, then a gear"), (3, "nothing here"),
                                   (4, None), (5, "Gear and plates")], "id long, t string")
    lex = spark.createDataFrame([("plates", "plate")], "form string, lemma string")
    cats = spark.createDataFrame([("plate", "kitchen"), ("gear", "workshop")], "lemma string, category string")
    got = {r.id: r.category for r in categorize_text(texts, "id", "t", lex, cats).collect()}
    assert got == {1: "workshop", 2: "kitchen", 3: None, 4: None, 5: "workshop"}
    vocab = {r.lemma: (r.occurrences, r.texts) for r in lemma_vocabulary(texts, "id", "t", lex).collect()}
    assert vocab["plate"] == (3, 3) and vocab["gear"] == (3, 3) and vocab["and"] == (2, 2)


def test_regex_filter_counts_non_overlapping_matches(spark):
    docs = spark.createDataFrame([(1, "en", "MIT License; licensed under the licence"), (2, "en", "no match")],
                                 "doc_id long, lang string, text string")
    got = [tuple(r) for r in regex_filter(docs, "text", r"(?i)\blicen[cs]e[ds]?\b", ["doc_id", "lang"]).collect()]
    assert got == [(1, "en", "License", 3)]
