"""The text operators applied to a data folder's tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm import decontamination, labelled, line_dedup, mixing, near_duplicates, quality_classifier, quality_rules, repeated_text, sharding, token_alignment, toxicity, web_archives


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its share of benchmark words and the items they come from."""
    return decontamination.contamination_report(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")).drop("items")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, by a machine that never saw the labels of the held-out quarter."""
    docs, held_out = table(spark, sf_dir, "documents"), labelled.fold(F.col("doc_id"), 4) == 2
    machine = toxicity.fit_on(docs, table(spark, sf_dir, "labels"), ~held_out)
    return toxicity.toxicity_scores(docs, machine).withColumn("held_out", held_out)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, by a network that never saw the labels of the held-out fifth."""
    docs, held_out = table(spark, sf_dir, "documents"), labelled.fold(F.col("doc_id"), 5) == 0
    vectors = quality_classifier.word_vectors(docs)
    network = quality_classifier.fit_on(docs, table(spark, sf_dir, "labels"), ~held_out, vectors)
    return quality_classifier.quality_scores(docs, vectors, network).withColumn("held_out", held_out)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mixture of all sources by the weights 5, 2, 1 takes of every document."""
    return mixing.mixing_report(table(spark, sf_dir, "documents"))


def rule_votes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality counts and whether the rules together keep it."""
    return quality_rules.judge(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior")


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards with equal numbers of rows, equal texts together."""
    return sharding.manifest(sharding.assign_shards(table(spark, sf_dir, "documents"), 40)).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates, over shingles of two words."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), width=2)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document repeats of earlier text in runs of 100 bytes or more."""
    return repeated_text.repeated_passages(table(spark, sf_dir, "documents")).drop("spans")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines of every document that an earlier line is like but for one word."""
    return line_dedup.repeated_lines(table(spark, sf_dir, "documents"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    return token_alignment.alignment_report(table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, equal ones stored once."""
    return web_archives.archived_pages(table(spark, sf_dir, "pages"))
