"""The corpus pipeline on the smallest table and on an empty one."""

from __future__ import annotations

import corpus_pipeline
from tidemark.llm.tables import stored


def test_stages_keep_the_columns_and_drop_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = corpus_pipeline.read_documents(spark, folder)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0


def test_an_empty_table_passes_all_stages(spark, data_dir):
    docs = stored(corpus_pipeline.read_documents(spark, f"{data_dir}/sf0.001").limit(0), "test")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "test")
    assert docs.count() == 0
