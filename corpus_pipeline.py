"""The corpus pipeline: from raw documents to a mixed, sharded training set.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's docs. All stages keep the columns of documents; the last adds shard and slot.
When a stage begins, the work tables of the one before are deleted, so its result must be written by then.

Null and empty texts pass every stage: they are neither toxic nor alike nor benchmark text, and take up no words of the mixture.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from vaultkit.llm.queries import table
from vaultkit.llm.storage import discard, settled, work_tables

SHARDS = 40
_left_over: list[str] = []


def _stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _left_over)
        with work_tables() as made:
            result = work(spark, docs, sf_dir)
        _left_over.extend(made)
        return result

    return run_stage


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under the threshold."""
    machine = toxicity.fit_on(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.toxicity_scores(docs, machine, keep_below=True)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


@_stage
def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in the benchmark."""
    return decontamination.remove_contamination(docs, table(spark, sf_dir, "benchmark"))


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out until every source has its share of the words."""
    return mixing.mix(docs)


@_stage
def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mixture by shard and slot."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("drop toxic", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("cut benchmark", cut_benchmark),
    ("mix sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. The result is stored in one folder for each shard."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"), *(["shard"] if stage is shard else []))
    return docs
