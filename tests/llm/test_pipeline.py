import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    first = corpus_pipeline.STAGES[0][1](spark, docs, sf_small)
    assert first.schema == docs.schema and 0.7 * docs.count() < first.count() < docs.count()
    hidden = corpus_pipeline.hide_secrets(spark, docs, sf_small)
    assert hidden.schema == docs.schema and hidden.count() == docs.count()
    assert hidden.where(F.length("text") != F.col("n_chars")).count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_on_odd_documents(spark, sf_small, odd_documents, no_documents, stage):
    odd = odd_documents.drop("n_chars").withColumns({c: F.lit(7) for c in ("toxicity", "kept", "rows", "mix", "same")})
    kept = stage(spark, odd, sf_small)
    assert kept.schema.names == odd.schema.names and kept.where("toxicity <> 7 or kept <> 7 or rows <> 7 or mix <> 7 or same <> 7").count() == 0
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    if stage is not corpus_pipeline.mix_sources:
        assert {1, 2, 4} <= ids
    if stage is corpus_pipeline.drop_near_duplicates:
        assert kept.count() == len(ids) and {0, 10} <= ids and not ids & {5, 11}
    assert stage(spark, no_documents, sf_small).count() == 0


def test_whole_pipeline(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    assert result.columns == ["doc_id", "n_tokens", "ids"]
    assert result.count() > 100 and result.where(F.size(F.split("ids", " ")) != F.col("n_tokens")).where("n_tokens > 0").count() == 0
