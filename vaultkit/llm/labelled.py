"""Bounded samples of labelled documents for fitting text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
SAMPLE_ROWS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """(label, text) of at most SAMPLE_ROWS labelled documents, picked evenly by the hash of their id.

    Null labels and ids are left out, and of an id with several labels the highest counts.
    """
    picked = (
        labels.filter(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    )
    # The limit above bounds what is broadcast.
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(picked), "doc_id").select("label", "text"))
