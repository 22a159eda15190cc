"""The warehouse jobs: load extracts, stage the change log, build the vault.

A warehouse has one root folder:

    <root>/source/<table>          typed source tables (with line_no), one folder per delivery
    <root>/quarantine/             rejected extract fields and undecodable change records
    <root>/changes/batch_id=<b>    decoded change log, partitioned by table_name
    <root>/vault/<table>            vault tables (see ``vaultkit.plans.store``)
    <root>/marts/<mart>            marts (see ``vaultkit.plans.mart_store``)

Each job reads its inputs, writes its outputs once, and can be re-run.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultkit.model import EXTRACT_TABLES, HUBS, LINKS, SATELLITES, SOURCE_TABLES, TABLES_BY_NAME, SourceTable
from vaultkit.operators import changes as ch
from vaultkit.operators.events import entity_events
from vaultkit.operators.ingest import ingest
from vaultkit.plans.mart_store import MartStore
from vaultkit.plans.store import VaultStore, in_parallel, read_if_written
from vaultkit.sources.extracts import CHANGE_LOG_SCHEMA, read_change_log, read_extract


def read_change_log_schema():
    return CHANGE_LOG_SCHEMA

log = logging.getLogger("vaultkit")

# Each wave's tables only refer to tables of the waves before.
LOAD_WAVES = (("users", "products", "warehouses", "pickup_points"), ("user_addresses", "orders"),
              ("order_items", "shipments"))


class Warehouse:
    """Paths and jobs of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = VaultStore(spark, f"{self.root}/vault")
        self.marts = MartStore(spark, f"{self.root}/marts")

    # ------------------------------------------------------------- sources
    def source_path(self, table: str) -> str:
        return f"{self.root}/source/{table}"

    def load_extracts(self, data_dir: str, tables=EXTRACT_TABLES) -> list[tuple[str, DataFrame]]:
        """Load a data folder's extracts as one delivery; returns each table's line counts (one row each)."""
        return self.load_delivery({t.name: read_extract(self.spark, data_dir, t) for t in tables})

    def load_delivery(self, extracts: dict[str, DataFrame], delivery: int = 1) -> list[tuple[str, DataFrame]]:
        """Add a delivery of extracts to the source tables, parents before children.

        Stored rows stay as they are. A table with a business key only gains keys that it lacks;
        order items have none and keep every accepted line. A delivery that a table already has is
        not loaded again. Rejected fields go to the quarantine with their line and reason.
        """
        counts = {}
        for wave in LOAD_WAVES:
            chosen = [t for t in EXTRACT_TABLES if t.name in wave and t.name in extracts]
            counts |= zip(chosen, in_parallel(lambda t: self._load(t, extracts[t.name], delivery), chosen))
        return [(t.extract_name, counts[t]) for t in EXTRACT_TABLES if t in counts]

    def _load(self, t: SourceTable, raw: DataFrame, delivery: int) -> DataFrame:
        rows, rejects, conformed = ingest(raw, t)
        path, schema = f"{self.source_path(t.name)}/delivery={delivery}", self._source_schema(t)
        if read_if_written(self.spark, path, schema) is None:
            stored = read_if_written(self.spark, self.source_path(t.name), schema)
            if stored is not None and t.business_key:
                rows = rows.join(stored.select(t.business_key), t.business_key, "left_anti")
            rejects.write.mode("overwrite").parquet(f"{self.root}/quarantine/extracts/{t.name}/delivery={delivery}")
            rows.select(*schema.names).write.parquet(path)
        written = self.spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1))).scalar()
        read = conformed.agg(F.count(F.lit(1)).alias("lines_read"),
                             F.count_if(F.size("rejects") == 0).alias("accepted"))
        log.info("loaded %s", t.name)
        return read.select("*", written.alias("written"))

    def _source_schema(self, t: SourceTable) -> T.StructType:
        return T.StructType([T.StructField("line_no", T.LongType()), *t.schema.fields])

    def source_rows(self, table: str | SourceTable, with_delivery: bool = False) -> DataFrame:
        """A source table's rows from all deliveries."""
        t = TABLES_BY_NAME[table] if isinstance(table, str) else table
        schema = self._source_schema(t).add("delivery", T.IntegerType())
        rows = self.spark.read.schema(schema).parquet(self.source_path(t.name))
        return rows if with_delivery else rows.drop("delivery")

    # ----------------------------------------------------------- change log
    def changes_path(self, batch_id: int) -> str:
        return f"{self.root}/changes/batch_id={batch_id}"

    def stage_changes(self, log_records: DataFrame, batch_id: int, tables=SOURCE_TABLES) -> DataFrame:
        """Decode a slice of the change log once, for every table it feeds; returns it as stored.

        Records of source tables other than ``tables`` are left for another batch.
        """
        staged = ch.decode_records(ch.source_records(log_records, tables), tables)
        self._staged_schema = staged.schema
        staged.write.mode("overwrite").partitionBy("table_name").parquet(self.changes_path(batch_id))
        stored = self._read_staged(self.changes_path(batch_id))
        ch.quarantined(stored).write.mode("overwrite").parquet(f"{self.root}/quarantine/changes/batch_id={batch_id}")
        return stored

    def quarantined_changes(self) -> DataFrame:
        """Change records that could not be decoded; one that came in several batches appears once."""
        stored = self.spark.read.schema("topic string, partition int, offset long, reason string, value string")
        return stored.parquet(f"{self.root}/quarantine/changes").drop("batch_id").distinct()

    def _read_staged(self, path: str) -> DataFrame:
        schema = getattr(self, "_staged_schema", None)
        if schema is None:
            empty = self.spark.createDataFrame([], read_change_log_schema())
            schema = self._staged_schema = ch.decode_records(ch.source_records(empty)).schema
        cols = [f.name for f in schema.fields]
        return self.spark.read.schema(schema).parquet(path).select(*cols)

    def staged_changes(self) -> DataFrame:
        """Every staged batch of the change log."""
        return self._read_staged(f"{self.root}/changes")

    # ---------------------------------------------------------------- vault
    def apply_batch(self, batch_id: int, staged: DataFrame | None, with_snapshot: bool,
                    batch_time=None, tables=EXTRACT_TABLES) -> None:
        """Load one batch of events into all 21 vault tables, or those fed by ``tables`` (one write per table).

        Readers see the batch in all tables at once, after the last write. A batch id that a table
        already has is skipped, so a retried or replayed batch changes nothing.
        """
        batch_time = batch_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        work = []
        for t in tables:
            snap = self.source_rows(t) if with_snapshot else None
            changes = ch.table_changes(staged, t) if staged is not None else None
            if snap is None and changes is None:
                continue
            nothing = snap is None and changes.isEmpty()
            events = None if nothing else entity_events(snap, changes, t)
            work += [(spec.name, events) for spec in (*HUBS, *LINKS, *SATELLITES) if spec.source == t.name]
        in_parallel(lambda w: self.store.add(*w, batch_id, batch_time), work)
        self.store.commit()
        log.info("vault batch %s applied", batch_id)

    def build(self, data_dir: str, batch_time=None) -> None:
        """Full build: extracts as snapshot plus the whole change log, as batch 0."""
        self.load_extracts(data_dir)
        staged = self.stage_changes(read_change_log(self.spark, data_dir), 0)
        self.apply_batch(0, staged, with_snapshot=True, batch_time=batch_time)

    def last_batch(self) -> int | None:
        """The last batch that the vault has."""
        return self.store.last_batch("hub_user")

    def vault_table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def current(self, sat: str) -> DataFrame:
        return self.store.read_satellite(sat, current_only=True)
