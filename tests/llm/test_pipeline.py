"""The corpus pipeline: every stage does its part on all that the one before kept."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from zonalytics.llm.arrays import stored


def test_stages(spark, data_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    root = str(data_dir / "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, seen = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "stage")
        seen.append(docs)
    assert all(d.columns == columns for d in seen[:-1])
    sizes = [d.count() for d in seen]
    assert sizes[0] > sizes[1] > sizes[2] > 0 and sizes[4] == sizes[3] >= sizes[2]
    assert {r.doc_id for r in seen[2].collect()} == {r.doc_id for r in seen[3].collect()}

    # The ids follow the mix: the files' order of documents is that of the token stream.
    mixed = seen[3].select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()
    encoded = seen[4].orderBy("start").collect()
    assert [r.doc_id for r in mixed] == [r.doc_id for r in encoded]
    assert max(Counter(r.doc_id for r in seen[1].where("doc_id is not null").collect()).values()) == 1
