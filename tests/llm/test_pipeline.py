"""The corpus pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline
from monthclose.llm.staging import staged


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, sf001), "test")
        assert 0.6 * left <= docs.count() <= left, name
        left = docs.count()
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert docs.where("NOT lossless").count() == 0


def test_stages_accept_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, sf001), "test")
    assert docs.count() == 0


def test_stages_keep_further_columns_and_rows_without_id(spark, sf001):
    names = ["quality", "kept", "base_failed", "known", "rest", "long", "secrets", "row", "document", "limits", "file", "place"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("CAST(NULL AS bigint) AS doc_id", "* EXCEPT (doc_id)", *(f"doc_id AS {name}" for name in names))
    docs = staged(docs.unionAll(docs), "test")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = staged(stage(spark, docs, sf001), "test"), docs
        assert docs.columns == before.columns and 0 < docs.count() <= before.count()
        assert docs.where(" OR ".join(f"{name} <> quality" for name in names)).count() == 0
        if name == "near-duplicates":
            assert docs.count() == docs.select("quality").distinct().count()
