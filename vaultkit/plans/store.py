"""Where vault and mart tables live, and how a batch writes them.

Parquet tables cannot be updated in place, and Spark refuses to overwrite a
table it is reading. So every write of the vault goes to a folder of its own:

- A table's first batch, or its last compaction, is its *base*: the finished
  rows, satellites with their validity intervals and split by state, so that
  readers of current rows skip the closed ones.
- Each later batch adds a folder with its own rows only. Readers merge them:
  keys that no later batch touched come straight from the base, the few others
  are put together anew from all their rows (``vaultkit.operators.vault``).
- A log names the folders that count. One append per batch or compaction makes
  all its tables visible at once; folders of a run that stopped before are
  never read. A batch id that is in the log is skipped, so replays and retried
  stream batches change nothing. Batch ids must rise.
- ``compact`` writes each table's merged rows as its new base and starts a new
  log generation. Readers that hold the old folders can finish; the storage's
  own clean-up rules may remove those folders later.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultkit.model import SPECS_BY_NAME, VAULT_TABLES, SatelliteSpec
from vaultkit.operators.vault import (key_sightings, keyed_schema, merge_keyed, merge_satellite,
                                      satellite_additions, satellite_schema)

log = logging.getLogger("vaultkit")

LOG_SCHEMA = T.StructType([
    T.StructField("tbl", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("folder", T.StringType()), T.StructField("generation", T.IntegerType())])

# Tables written at the same time: their jobs are small next to a cluster.
WRITERS = 4


class Addition(NamedTuple):
    """One batch's rows of a table; no folder if the batch brought none."""

    batch_id: int
    folder: str | None


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def in_parallel(work, items) -> list:
    """Run ``work`` for each item from a few threads; the first fault is raised."""
    with ThreadPoolExecutor(WRITERS) as pool:
        return list(pool.map(work, items))


class VaultStore:
    """The vault tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = 0
        self._additions: dict[str, list[Addition]] = {}
        self._pending: list[tuple] = []
        self._written: dict[str, list[str]] = {}   # folders that this object made, by table
        self._open()

    # ------------------------------------------------------------------- log
    def _open(self) -> None:
        """Read which folders count: one row per table and batch since the last compaction."""
        written = read_if_written(self.spark, f"{self.root}/_log", LOG_SCHEMA)
        if written is None:
            return
        self.generation = written.agg(F.max("generation")).first()[0] or 0
        for r in written.filter(F.col("generation") == self.generation).orderBy("batch_id").collect():
            self._additions.setdefault(r["tbl"], []).append(Addition(r["batch_id"], r["folder"]))

    def committed(self, tbl: str, batch_id: int) -> bool:
        """Whether the table has this batch; a compacted table has every batch up to its last one."""
        had = self._additions.get(tbl, [])
        return any(a.batch_id == batch_id for a in had) or bool(had and batch_id <= had[0].batch_id)

    def last_batch(self, tbl: str) -> int | None:
        return max((a.batch_id for a in self._additions.get(tbl, [])), default=None)

    def commit(self) -> None:
        """Make the batch's tables visible, all at once."""
        if not self._pending:
            return
        (self.spark.createDataFrame(self._pending, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_log"))
        for tbl, batch_id, folder, _ in self._pending:
            self._additions.setdefault(tbl, []).append(Addition(batch_id, folder))
        log.info("committed %s table batches", len(self._pending))
        self._pending = []

    # --------------------------------------------------------------- writing
    def add(self, tbl: str, events: DataFrame | None, batch_id: int, batch_time) -> None:
        """Write what a batch's events add to a table; visible after ``commit``."""
        if self.committed(tbl, batch_id):
            return
        if events is None:
            self._pending.append((tbl, batch_id, None, self.generation))
            return
        spec, first = SPECS_BY_NAME[tbl], self._folders(tbl) == []
        if isinstance(spec, SatelliteSpec):
            rows = satellite_additions(events, spec, batch_time, finished=first)
        else:
            rows = key_sightings(events, spec, None if first else self._rows(tbl), batch_time)
        self._pending.append((tbl, batch_id, self._write(tbl, rows), self.generation))

    def _write(self, tbl: str, rows: DataFrame, pack: bool = False) -> str:
        """Write rows to a new folder of the table; with ``pack``, they move once more to fill few files."""
        folder = uuid.uuid4().hex
        self._written.setdefault(tbl, []).append(folder)
        writer = rows.hint("rebalance") if pack else rows
        if isinstance(SPECS_BY_NAME[tbl], SatelliteSpec):
            state = (F.when(F.col("is_current") == 1, "current").when(F.col("is_current") == 0, "closed")
                     .otherwise("other"))
            writer.withColumn("state", state).write.partitionBy("state").parquet(f"{self.root}/{tbl}/load={folder}")
        else:
            writer.write.parquet(f"{self.root}/{tbl}/load={folder}")
        return folder

    # --------------------------------------------------------------- reading
    def _folders(self, tbl: str) -> list[str]:
        return [a.folder for a in self._additions.get(tbl, []) if a.folder]

    def _schema(self, tbl: str) -> T.StructType:
        spec = SPECS_BY_NAME[tbl]
        if isinstance(spec, SatelliteSpec):
            return T.StructType(satellite_schema(spec).fields + [T.StructField("state", T.StringType())])
        return keyed_schema(spec)

    def _read(self, tbl: str, folders: list[str], columns=None) -> DataFrame:
        """Rows of some folders as one relation, so a plan does not grow with the number of batches."""
        schema = self._schema(tbl)
        if columns is not None:
            schema = T.StructType([f for f in schema.fields if f.name in columns])
        if not folders:
            return self.spark.createDataFrame([], schema)
        table = f"{self.root}/{tbl}"
        return (self.spark.read.schema(schema).option("basePath", table)
                .parquet(*[f"{table}/load={f}" for f in folders]).select(*schema.names))

    def _rows(self, tbl: str) -> DataFrame:
        return self._read(tbl, self._folders(tbl))

    def merged(self, tbl: str, state: str | None = None) -> DataFrame:
        """The table that its base and all later batches make, with all internal rows and columns.

        With ``state``, only those rows of the base are read where no later batch touched the key.
        """
        spec, folders = SPECS_BY_NAME[tbl], self._folders(tbl)
        chosen = lambda df: df.filter(F.col("state") == state) if state else df
        base = self._read(tbl, folders[:1])
        if len(folders) < 2:
            return chosen(base)
        keys = list(spec.key_columns)
        touched = self._read(tbl, folders[1:], keys).distinct()
        later = self._read(tbl, folders).join(touched, keys, "left_semi")
        if isinstance(spec, SatelliteSpec):
            anew = merge_satellite(later.drop("state"), spec).withColumn(
                "state", F.when(F.col("is_current") == 1, "current").when(F.col("is_current") == 0, "closed").otherwise("other"))
        else:
            anew = merge_keyed(later, spec)
        untouched = chosen(base).join(touched, keys, "left_anti")
        return untouched.unionByName(chosen(anew))

    def keys_since(self, tbl: str, batch_id: int) -> DataFrame | None:
        """Keys that batches after ``batch_id`` added rows for; None if a compaction has folded such a batch in."""
        had = self._additions.get(tbl, [])
        base = next((a for a in had if a.folder), None)
        if base is not None and base.batch_id > batch_id:
            return None
        later = [a.folder for a in had if a.folder and a.batch_id > batch_id]
        return self._read(tbl, later, SPECS_BY_NAME[tbl].key_columns).distinct()

    def read_satellite(self, tbl: str, current_only: bool = False) -> DataFrame:
        """A satellite's versions, or only the current one of each key."""
        rows = self.merged(tbl, "current") if current_only else self.merged(tbl).filter(F.col("is_current").isNotNull())
        return rows.select(*satellite_schema(SPECS_BY_NAME[tbl]).names)

    def read(self, tbl: str) -> DataFrame:
        """A vault table as of its committed batches."""
        if tbl not in self._additions:
            raise KeyError(f"{tbl} has not been built")
        if isinstance(SPECS_BY_NAME[tbl], SatelliteSpec):
            return self.read_satellite(tbl)
        return self.merged(tbl).select(*keyed_schema(SPECS_BY_NAME[tbl]).names).drop("ev_ord")

    # ------------------------------------------------------------ compaction
    def files(self, tbl: str) -> int:
        """Data files that a reader of the table opens."""
        return len(self._rows(tbl).inputFiles())

    def compact(self) -> None:
        """Write every table's merged rows as its new base; a run that stops before the end changes nothing."""
        built = [t for t in VAULT_TABLES if t in self._additions]
        folders = in_parallel(lambda t: self._write(t, self.merged(t).drop("state"), pack=True) if self._folders(t) else None, built)
        self._pending = [(t, self.last_batch(t), f, self.generation + 1) for t, f in zip(built, folders)]
        self._additions, self.generation = {}, self.generation + 1
        self.commit()

    def rewrite(self, changes: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Replace all stored rows of some tables, at once, and delete the folders that held them.

        Each function takes a table's merged rows with their internal columns. Only folders that this
        object wrote are deleted; others that still hold old rows are named in a warning.
        """
        old = {t: self._folders(t) for t in changes if self._folders(t)}
        new = dict(zip(old, in_parallel(lambda t: self._write(t, changes[t](self.merged(t).drop("state"))), old)))
        kept = [(t, *a, self.generation + 1) for t, had in self._additions.items() if t not in new for a in had]
        self._pending = kept + [(t, self.last_batch(t), folder, self.generation + 1) for t, folder in new.items()]
        self._additions, self.generation = {}, self.generation + 1
        self.commit()
        for t, folder in new.items():
            own = [f for f in self._written[t] if f != folder]
            for f in own:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{t}/load={f}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written[t] = [folder]
            if left := set(old[t]) - set(own):
                log.warning("%s: old rows remain in load=%s", t, ", load=".join(sorted(left)))


# ----------------------------------------------------------------- mart writes

def upsert_by_key(target: DataFrame, batch: DataFrame, keys, latest_by: str | None = None) -> DataFrame:
    """Rows of the batch replace target rows with the same key (NULL-safe); new keys are added.

    If the batch may have several rows per key, ``latest_by`` names the column whose highest value wins.
    """
    if latest_by is not None:
        batch = (batch.groupBy(*keys).agg(F.max_by(F.struct(*batch.columns), latest_by).alias("_row"))
                 .select("_row.*"))
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(batch[k])
        cond = c if cond is None else cond & c
    kept = target.join(batch, cond, "left_anti")
    return batch.unionByName(kept)
