"""Both text classifiers: accuracy on held-out labels, and odd input."""

import os

import pytest
from pyspark.sql import functions as F

from vaultkit.llm import queries, quality_classifier, toxicity
from vaultkit.llm.labelled import fold


@pytest.mark.parametrize("name, label, least", [("quality_scores", "quality", 0.93), ("toxicity_scores", "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, name, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scores = getattr(queries, name)(spark, folder)
    joined = scores.join(queries.table(spark, folder, "labels"), "doc_id").filter("held_out")
    row = joined.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.min("score"), F.max("score"), F.corr("score", label)).first()
    print(name, row)
    assert row[0] >= least and row[1] >= 0 and row[2] <= 1
    assert scores.count() == queries.table(spark, folder, "documents").count()


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "a b c"), (3, "a b c"), (None, "x" * 50_000)])
    for rows in ([], [(1, 1, 1), (None, 0, 0), (3, None, None)], [(2, 0, 0), (3, 1, 1), (3, 0, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
        usable = fold(F.col("doc_id"), 1) == 0
        machine = toxicity.fit_on(docs, labels, usable)
        assert toxicity.toxicity_scores(docs, machine).count() == 5
        assert toxicity.toxicity_scores(docs, machine, threshold=1.1, keep_below=True).columns == docs.columns
        vectors = quality_classifier.word_vectors(docs)
        net = quality_classifier.fit_on(docs, labels, usable, vectors)
        assert all(0 <= r.score <= 1 for r in quality_classifier.quality_scores(docs, vectors, net).collect())
