"""The stages of the corpus pipeline, one after the other, over odd rows and over an empty table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from starcube.llm.storage import staged, table


def test_stages_keep_all_columns_and_whole_texts(spark, data_dir):
    source_dir = os.path.join(data_dir, "odd")
    own = ("n_removed", "_doc", "_removed", "row", "component", "n_hit", "language")
    docs = table(spark, source_dir, "documents")
    docs = docs.withColumns({name: F.lit("own") for name in own})
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        kept = staged(stage(spark, docs, source_dir), name)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
        assert kept.select(*own).distinct().collect() == [("own",) * len(own)], name
        docs = kept
    expected = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    found = tokenize(spark, docs, source_dir).select("doc_id", "text_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_an_empty_table_passes_all_stages(spark, data_dir, scratch):
    for name in ("documents", "benchmark"):
        table(spark, os.path.join(data_dir, "odd"), name).limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "n_tokens", "token_ids", "text_sha256"] and found.count() == 0
