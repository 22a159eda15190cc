"""A mirror of a source table kept current from its change log.

The extract is the starting state, keyed by serial id. Each record replaces the
row with its id, in (partition, offset) order; a delete removes it. The last
event per id wins: its position comes from a hash aggregate and the winning
event is kept by a semi join on (id, position), a unique pair, so an id with a
very long history does not tie a task down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.model import SourceTable
from vaultkit.operators.events import entity_events


def last_events(rows: DataFrame, changes: DataFrame, table: SourceTable) -> DataFrame:
    """The last event of every serial id, deletes included."""
    sid = table.serial
    events = entity_events(rows, changes, table, include_deletes=True).filter(F.col(sid).isNotNull())
    last = events.groupBy(sid).agg(F.max("ev_ord").alias("ev_ord"))
    return events.join(last, [sid, "ev_ord"], "left_semi")


def mirror_table(rows: DataFrame, changes: DataFrame, table: SourceTable) -> DataFrame:
    return last_events(rows, changes, table).filter(F.col("op") != "d").select(*[c.name for c in table.columns])


def rows_left_at_source(rows: DataFrame, changes: DataFrame, table: SourceTable) -> DataFrame:
    """The source table at the end of the log; a row is also gone if its last event is flagged as deleted."""
    gone = (F.col("op") == "d") | F.coalesce("deleted", F.lit(False))
    return last_events(rows, changes, table).filter(~gone).select(*[c.name for c in table.columns])
