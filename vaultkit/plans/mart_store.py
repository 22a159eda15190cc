"""Marts in dated versions.

Each write of a mart goes to a folder of its own. A log tells, for every business date, which
folder holds it: a full refresh replaces all dates, a partial one only those it names, also if
it has no rows for them. Whoever reads an earlier version while the mart is replaced can finish,
and a run that stops before its log entry changes nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultkit.plans.store import read_if_written

log = logging.getLogger("vaultkit")

LOG_SCHEMA = "mart string, version int, folder string, whole boolean, day date, batch_id long"


class MartStore:
    """The marts under one folder; each has a business date column."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, mart: str) -> DataFrame:
        written = read_if_written(self.spark, f"{self.root}/_log", LOG_SCHEMA)
        return (self.spark.createDataFrame([], LOG_SCHEMA) if written is None else written).filter(F.col("mart") == mart)

    def built_with(self, mart: str) -> int | None:
        """The last vault batch that the mart takes account of, or None before its first build."""
        return self._log(mart).agg(F.max_by("batch_id", "version")).first()[0]

    def write(self, mart: str, rows: DataFrame, date_column: str, *then: str) -> str:
        """Write rows to a new folder, ordered by date so that readers of few dates skip most of it.

        Further columns to order by let a date with very many rows spread over several tasks.
        """
        folder = uuid.uuid4().hex
        rows.repartitionByRange(date_column, *then).sortWithinPartitions(date_column, *then).write.parquet(f"{self.root}/{mart}/{folder}")
        return folder

    def publish(self, mart: str, folder: str | None, batch_id: int | None, days: list | None = None) -> None:
        """Make a written folder count: for all dates, or only for ``days``."""
        version = (self._log(mart).agg(F.max("version")).first()[0] or 0) + 1
        entries = [(mart, version, folder, days is None, day, batch_id) for day in (days or [None])]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        log.info("mart %s, version %s: %s", mart, version, "all dates" if days is None else f"{len(days)} dates")

    def replace(self, mart: str, rows: DataFrame, date_column: str, batch_id: int | None = None, days: list | None = None) -> None:
        """Write rows in place of all dates, or of ``days``, and log how many there are."""
        folder = self.write(mart, rows, date_column)
        log.info("mart %s: %s rows written", mart, self.folder_rows(mart, folder, rows.schema).count())
        self.publish(mart, folder, batch_id, days)

    def folder_rows(self, mart: str, folder: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{mart}/{folder}")

    def read(self, mart: str, schema: T.StructType, date_column: str) -> DataFrame:
        """The mart as it stands now; later replacements don't change what this reads."""
        entries = self._log(mart).filter(F.col("folder").isNotNull()).orderBy("version").collect()
        whole = max((i for i, e in enumerate(entries) if e["whole"]), default=None)
        if whole is None:
            return self.spark.createDataFrame([], schema)
        base, holder = entries[whole]["folder"], {e["day"]: e["folder"] for e in entries[whole + 1:]}
        rows = self.folder_rows(mart, base, schema)
        if not holder:
            return rows
        # One row per replaced business date: as many as the calendar has days at most.
        days = F.broadcast(self.spark.createDataFrame(list(holder.items()), f"{date_column} date, _folder string"))
        later = (self.spark.read.schema(schema).parquet(*[f"{self.root}/{mart}/{f}" for f in sorted(set(holder.values()))])
                 .withColumn("_in", F.element_at(F.split(F.input_file_name(), "/"), -2)))
        later = later.join(days, date_column).filter(F.col("_in") == F.col("_folder"))
        return rows.join(days, date_column, "left_anti").select(*schema.names).unionByName(later.select(*schema.names))
