"""Intermediate tables and global row numbers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.session import new_work_root


_watched: list[list[str]] = []


@contextmanager
def work_tables() -> Iterator[list[str]]:
    """The folders that `settled` writes meanwhile."""
    made: list[str] = []
    _watched.append(made)
    try:
        yield made
    finally:
        _watched.remove(made)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Delete work tables of this run, as `work_tables` listed them, once nothing reads them any more."""
    while made:
        path = spark._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def settled(df: DataFrame, label: str, *by: str) -> DataFrame:
    """The same rows, written once to the shared work folder (in folders by the columns `by`) and read from there.

    Cuts the lineage with files that outlive executors, and fixes whatever depends on how rows were dealt.
    """
    path = new_work_root(df.sparkSession, label)
    for made in _watched:
        made.append(path)
    df.write.partitionBy(*by).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns) if by else stored


def global_positions(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Number all rows from 0 in the given order, without bringing them into one task.

    Rows are dealt by ranges and sorted there; only one count for each range meets in one place.
    """
    local = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn(name, F.monotonically_increasing_id()))
    local = settled(local, f"order-{name}")
    part = F.shiftrightunsigned(F.col(name), 33)
    counts = local.groupBy(part.alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(F.col("part").alias("range_part"), before.alias("range_offset"))
    # One row for each shuffle partition.
    return (local.join(F.broadcast(offsets), part == F.col("range_part"))
            .withColumn(name, F.col(name).bitwiseAND((1 << 33) - 1) + F.col("range_offset"))
            .drop("range_part", "range_offset"))
