"""The corpus pipeline: each stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_reject(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet").cache()
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_root).cache()
        after = docs.count()
        if name != "packing":
            assert docs.columns == columns and 0.3 * before < after <= before, name
            assert docs.select("doc_id").distinct().count() == after
        before = after
    assert docs.agg({"length": "max"}).first()[0] <= 2048
