"""The whole corpus pipeline over a small table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= kept and len(left) > 0.5 * len(kept), name
        kept = left
        assert docs.columns == (columns if number < 4 else ["doc_id", "ids", "n_tokens"])
    assert docs.where("n_tokens = 0").count() == 0
