"""The stages one after the other, over a small made-up folder of tables."""

import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents_and_drop_copies(spark, documents, prose, tmp_path):
    texts = [prose(120) for _ in range(30)]
    leak = prose(25)
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)] + [(100, texts[3], "a"), (101, texts[4] + " more", "b"), (102, None, "a"), (103, "", "b"),
                                                                  (104, f"{prose(60)} {leak} {prose(60)}", "a")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, docs = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(kept["drop toxic"]) == len(rows)
    assert kept["drop toxic"].keys() - kept["drop near duplicates"].keys() == {100, 101}
    assert leak not in kept["cut benchmark"][104] and kept["cut benchmark"][5] == texts[5]
    assert kept["shard"].keys() == kept["mix sources"].keys() and {"shard", "slot"} <= set(docs.columns)
    assert all(os.path.exists(f"{tmp_path}/{name}") for name, _ in pipeline.STAGES)
