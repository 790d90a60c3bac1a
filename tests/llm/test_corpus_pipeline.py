"""Each stage works on what its predecessor kept, and its decisions take effect."""

import os

import pandas as pd

import corpus_pipeline


def test_stages_over_the_sample_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == documents.columns, name
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert len(documents.collect()) > len(kept[0]) == len(kept[1]) > len(kept[2]) > len(kept[3]) > 0
    assert kept[0] != kept[1]
    items = pd.read_parquet(f"{folder}/benchmark.parquet").text
    assert not any(item in text for item in items for text in kept[3].values())
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces.doc_id) == set(kept[3])
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
