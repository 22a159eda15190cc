"""Data Vault loaders: hubs, links and type-2 satellites, as set operations.

A batch only adds rows to a table; ``merge_*`` then makes one table of all that was added. The
merged table depends on the events alone: a record that comes twice changes nothing, and a log
partition may run ahead of another. Only the records of one partition must come in offset order,
as consumers get them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultkit.functions.hashing import hash_diff, stable_id
from vaultkit.model import (HubSpec, LinkSpec, SatelliteSpec, TABLES_BY_NAME, record_source)
from vaultkit.operators.events import log_partition
from vaultkit.operators.history import by_traffic, change_points, version_intervals


# -------------------------------------------------------------- hubs and links

def keyed_schema(spec: HubSpec | LinkSpec) -> T.StructType:
    """Stored hub or link columns; the internal event order comes last."""
    text = [spec.id_column, *spec.key_columns]
    return T.StructType([*[T.StructField(n, T.StringType()) for n in text],
                         T.StructField("load_dts", T.TimestampNTZType()),
                         T.StructField("record_source", T.StringType()),
                         T.StructField("created_at", T.TimestampNTZType()),
                         T.StructField("ev_ord", T.DecimalType(38, 0))])


def key_sightings(events: DataFrame, spec: HubSpec | LinkSpec, stored: DataFrame | None,
                  batch_time) -> DataFrame:
    """Keys not yet stored, or seen at an earlier place of the log than stored, with that source time.

    A hub takes every key that is not NULL; a link needs all its keys, and none empty. The first
    event per key is a hash aggregate, so a key seen a billion times costs one row per task.
    """
    names = list(spec.key_columns)
    if isinstance(spec, HubSpec):
        seen = events.filter(F.col(spec.key).isNotNull())
    else:
        seen = events.select(*[F.col(src).alias(dst) for dst, src in spec.keys], "source_ts", "ev_ord")
        for n in names:
            seen = seen.filter(F.col(n).isNotNull() & (F.col(n) != ""))
    first = seen.groupBy(*names).agg(F.min_by("source_ts", "ev_ord").alias("load_dts"),
                                     F.min("ev_ord").alias("ev_ord"))
    if stored is not None:
        # The batch's keys are the small side, so the stored table need not move.
        known = (stored.select(*names, F.col("ev_ord").alias("_known"))
                 .join(first.select(*names), names, "left_semi"))
        first = (first.join(known, names, "left")
                 .filter(F.col("_known").isNull() | (F.col("ev_ord") < F.col("_known"))))
    return first.select(
        stable_id(*[F.col(n) for n in names]).alias(spec.id_column), *names, "load_dts",
        F.lit(record_source(spec.source)).alias("record_source"),
        F.lit(batch_time).cast("timestamp_ntz").alias("created_at"), "ev_ord")


def merge_keyed(rows: DataFrame, spec: HubSpec | LinkSpec) -> DataFrame:
    """One row per key: its first sighting."""
    columns = keyed_schema(spec).names
    row = F.struct(*[c for c in columns if c not in spec.key_columns])
    return (rows.groupBy(*spec.key_columns).agg(F.min_by(row, "ev_ord").alias("_row"))
            .select(*[F.col(c) if c in spec.key_columns else F.col("_row")[c].alias(c) for c in columns]))


# ------------------------------------------------------------------ satellites

def satellite_schema(spec: SatelliteSpec) -> T.StructType:
    """Stored satellite columns, internal ordering columns last."""
    src = TABLES_BY_NAME[spec.source]
    fields = [T.StructField(spec.id_column, T.StringType()),
              T.StructField(spec.parent_column, T.StringType())]
    if spec.version_key:
        fields.append(T.StructField(spec.version_key, src.column(spec.version_key).spark_type))
    fields += [T.StructField(a, src.column(a).spark_type) for a in spec.attributes]
    fields += [T.StructField("seq", T.LongType()),
               T.StructField("load_dts", T.TimestampNTZType()),
               T.StructField("load_end_dts", T.TimestampNTZType()),
               T.StructField("is_current", T.ByteType()),
               T.StructField("hash_diff", T.StringType()),
               T.StructField("record_source", T.StringType()),
               T.StructField("created_at", T.TimestampNTZType()),
               T.StructField("ev_ord", T.DecimalType(38, 0)),
               T.StructField("ev_chunk", T.LongType()),
               T.StructField("source_ts", T.TimestampNTZType())]
    return T.StructType(fields)


def satellite_columns(spec: SatelliteSpec) -> list[str]:
    """Published satellite columns (internal ordering columns left out)."""
    return [f.name for f in satellite_schema(spec).fields
            if f.name not in ("ev_ord", "ev_chunk", "source_ts")]


def satellite_events(events: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Project events to the satellite's key and attributes and hash them."""
    src = TABLES_BY_NAME[spec.source]
    keep = [F.col(spec.parent_source).alias(spec.parent_column)]
    if spec.version_key:
        keep.append(F.col(spec.version_key))
    keep += [F.col(a) for a in spec.attributes]
    attr_schema = T.StructType([T.StructField(a, src.column(a).spark_type) for a in spec.attributes])
    key_cols = list(spec.key_columns)
    present = None
    for k in key_cols:
        cond = F.col(k).isNotNull()
        present = cond if present is None else present & cond
    return (events.select(*keep, "seq", "source_ts", "ev_ord", "ev_chunk")
            .filter(present)
            .withColumn("hash_diff", hash_diff(attr_schema, spec.attributes)))


def _versions(events: DataFrame, spec: SatelliteSpec, finished: bool) -> DataFrame:
    """Events that may start a version, with their validity if the history is ``finished``."""
    keys = list(spec.key_columns)

    def history(rows: DataFrame, sliced: bool) -> DataFrame:
        points = change_points(rows, keys, part=log_partition, sliced=sliced)
        return version_intervals(points, keys, sliced=sliced) if finished else points

    return by_traffic(events, keys, history)


def satellite_additions(events: DataFrame, spec: SatelliteSpec, batch_time, finished: bool = False) -> DataFrame:
    """The batch's events that may start a version, as stored.

    An event that repeats its key's state within one log partition can never start a version and
    is left out. Nothing stored is read. With ``finished``, the batch is the whole history: rows get
    their validity, and those that start no version have ``is_current`` NULL.
    """
    rows = (_versions(satellite_events(events, spec), spec, finished)
            .withColumn(spec.id_column, stable_id(*[F.col(k) for k in spec.key_columns], F.col("ev_ord")))
            .withColumn("record_source", F.lit(record_source(spec.source)))
            .withColumn("created_at", F.lit(batch_time).cast("timestamp_ntz")))
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in satellite_schema(spec).fields])


def merge_satellite(rows: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """The history that all added rows of some keys make together."""
    bare = rows.drop("load_dts", "load_end_dts", "is_current")
    return _versions(bare, spec, finished=True).select(*satellite_schema(spec).names)
