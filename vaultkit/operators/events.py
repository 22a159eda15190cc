"""Entity events: the extract as a snapshot, followed by the logged changes.

Every event carries
- ``ev_ord``: its position in the entity's history as one sortable decimal
  (snapshot rows by line number first, then change records by partition and
  offset), so a min/max over it stays a hash aggregate;
- ``ev_chunk``: an order-preserving slice id used to split one key's history
  across tasks (snapshot rows form one slice; changes are sliced per log
  partition and arrival hour, which bounds a slice by the log's write rate);
- ``source_ts``, ``op`` and ``seq`` (the offset, -1 for snapshot rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.model import EXTRACT_TIME, SourceTable

ORD_TYPE = "decimal(38,0)"
STAGE_SCALE = 10 ** 35      # snapshot (0) before changes (1)
PART_SCALE = 10 ** 22       # log partition above offset
SNAPSHOT_CHUNK = -1
HOUR_MICROS = 3_600_000_000
CHUNK_PART_SCALE = 10_000_000


def event_order(stage, part, pos) -> F.Column:
    big = lambda n: F.lit(str(n)).cast(ORD_TYPE)
    return (F.lit(stage).cast(ORD_TYPE) * big(STAGE_SCALE)
            + part.cast(ORD_TYPE) * big(PART_SCALE) + pos.cast(ORD_TYPE)).cast(ORD_TYPE)


def arrival_chunk(partition: F.Column, ingested_at: F.Column, width_hours: int = 1) -> F.Column:
    """Slice id for a change record: log partition, then arrival time bucket.

    Offsets rise with arrival time within a partition, so slices of one key
    follow its event order.
    """
    hours = F.floor(F.unix_micros(ingested_at.cast("timestamp")) / (HOUR_MICROS * width_hours))
    return (partition.cast("bigint") * CHUNK_PART_SCALE + hours).cast("bigint")


def log_partition(chunk: F.Column) -> F.Column:
    """The log partition of a slice id; snapshot rows have one of their own (-1)."""
    return F.floor(chunk / CHUNK_PART_SCALE)


def snapshot_events(rows: DataFrame, table: SourceTable) -> DataFrame:
    """Ingested rows as snapshot events (op 'r', extract time, seq -1), in line order."""
    return rows.select(
        *[c.name for c in table.columns],
        F.lit("r").alias("op"),
        F.lit(EXTRACT_TIME).cast("timestamp_ntz").alias("source_ts"),
        F.lit(-1).cast("bigint").alias("seq"),
        event_order(0, F.lit(0), F.col("line_no")).alias("ev_ord"),
        F.lit(SNAPSHOT_CHUNK).cast("bigint").alias("ev_chunk"),
        F.lit(False).alias("deleted"))


def logged_events(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Decoded change records of one table as events."""
    return changes.select(
        *[c.name for c in table.columns], "op", "source_ts",
        F.col("offset").cast("bigint").alias("seq"),
        event_order(1, F.col("partition"), F.col("offset")).alias("ev_ord"),
        arrival_chunk(F.col("partition"), F.col("ingested_at")).alias("ev_chunk"), "deleted")


def entity_events(snapshot_rows: DataFrame | None, changes: DataFrame | None,
                  table: SourceTable, include_deletes: bool = False) -> DataFrame:
    """Snapshot rows, then change records, of one source table; deletes skipped by default."""
    parts = []
    if snapshot_rows is not None:
        parts.append(snapshot_events(snapshot_rows, table))
    if changes is not None:
        parts.append(logged_events(changes, table))
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    return ev if include_deletes else ev.filter(F.col("op") != "d")


def snapshot_event_rows(rows: DataFrame, table: SourceTable) -> DataFrame:
    """The generic snapshot event record of each ingested row."""
    bkey = F.col(table.change_key) if table.change_key else F.lit(None).cast("string")
    return rows.select(
        F.lit(table.name).alias("table_name"), F.col(table.serial).alias("row_id"),
        bkey.alias("business_key"), F.lit("r").alias("op"),
        F.lit(EXTRACT_TIME).cast("timestamp_ntz").alias("source_ts"),
        F.lit(-1).cast("bigint").alias("seq"))
