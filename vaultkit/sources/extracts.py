"""Readers for the service extracts and the change log.

Extracts arrive as tables of text (``line_no`` plus every source column as
written in the CSV file) or as the CSV files themselves; the change log arrives
as ``(topic, partition, offset, msg_key, value, ingested_at)`` records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vaultkit.model import SourceTable

CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType())])


def read_extract(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """An extract table of text columns (``<service>_<table>.parquet`` under data_dir)."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{table.extract_name}.parquet")
    return df.select("line_no", *[F.col(c.name).cast("string") for c in table.columns])


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured change records (``cdc_messages.parquet`` under data_dir)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/cdc_messages.parquet")


def csv_scan(spark: SparkSession, path: str, table: SourceTable, multiline: bool = False) -> DataFrame:
    """A CSV extract with a header, fields picked by name, all as text.

    No schema is passed (a schema binds by position). ``line_no`` is unique over
    all files of the path and rises with file name and line, so that 'first line
    wins' holds between files too. It is taken before any shuffle: the number of
    the file split, then the row in it. Multi-line records are opt-in because
    they stop splitting. Files that have a ``line_no`` column keep it.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", multiline).option("mode", "PERMISSIVE").csv(path))
    if "line_no" in raw.columns:
        return raw.select(F.col("line_no").try_cast("bigint").alias("line_no"), *[
            F.col(c.name).cast("string") if c.name in raw.columns else F.lit(None).cast("string").alias(c.name) for c in table.columns])
    picked = raw.select(
        *[F.col(c.name).cast("string") if c.name in raw.columns
          else F.lit(None).cast("string").alias(c.name) for c in table.columns],
        F.input_file_name().alias("_file"), F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row"))
    # One row for each split, so the window stays small.
    splits = (picked.select("_file", "_block").distinct()
              .withColumn("_split", F.row_number().over(Window.orderBy("_file", "_block"))))
    return (picked.join(splits, ["_file", "_block"])
            .withColumn("line_no", F.shiftleft(F.col("_split").cast("bigint"), 33) + F.col("_row"))
            .drop("_file", "_block", "_row", "_split"))
