"""The whole pipeline over small and odd tables."""

import pytest

from streetcourt.llm.durable import durable

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_odd_rows_pass_all_stages(spark, odd_documents, documents, scratch):
    texts = documents.selectExpr("doc_id + 100 AS doc_id", "text", "lang", "source", "n_chars")
    everything = odd_documents.select(texts.columns).union(texts)
    everything.write.parquet(f"{scratch}/documents.parquet")
    labels = everything.where("doc_id IS NOT NULL").selectExpr("doc_id", "cast(doc_id > 20 AS int) AS quality", "0 AS toxic")
    labels.write.parquet(f"{scratch}/labels.parquet")
    benchmark = texts.where("doc_id = 101").selectExpr("doc_id AS item_id", "text")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    docs = everything
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = durable(stage(spark, docs, scratch))
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in docs.collect()}
    assert 101 not in {r["doc_id"] for r in packed}
