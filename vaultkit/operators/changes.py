"""Change-log decoding.

A change record is ``(topic, partition, offset, msg_key, value, ingested_at)``
where ``value`` is a flat JSON row plus ``__op``, ``__source_ts_ms`` and
``__deleted``. The whole log is parsed in one pass against the union of all
source columns (every table's columns share one kind per name), so each record
is decoded once no matter how many vault tables it feeds. The result is one
wide, typed table with a ``reason`` column: NULL for decoded records,
'not_json' or 'bad_value' for records set aside.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultkit.functions.parsing import INTEGER_RE, epoch_ntz, parse_wire_value
from vaultkit.model import COORD, DEC, SOURCE_TABLES, TABLES_BY_NAME, TEXT, UUID, SourceTable


def _union_columns():
    cols, owners = {}, {}
    for t in SOURCE_TABLES:
        for c in t.columns:
            if c.name in cols and cols[c.name].kind != c.kind:
                if {cols[c.name].kind, c.kind} != {"uuid", "text"}:
                    raise ValueError(f"column {c.name} has two kinds")
            cols.setdefault(c.name, c)
            owners.setdefault(c.name, []).append(t.name)
    return cols, owners


UNION_COLUMNS, COLUMN_OWNERS = _union_columns()
META_FIELDS = ("__op", "__source_ts_ms", "__deleted")
CORRUPT = "_corrupt_record"
RAW_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in (*UNION_COLUMNS, *META_FIELDS, CORRUPT)])

CHANGE_META = ("topic", "partition", "offset", "ingested_at", "table_name", "op", "source_ts",
               "deleted", "row_id", "business_key")


def source_records(log: DataFrame, tables=SOURCE_TABLES) -> DataFrame:
    """Records of the source tables' topics with a value, each (topic, partition, offset) once.

    Heartbeats and tombstones (a null value after a delete) are dropped here.
    Copies of a record are identical, so any one of them stands for it.
    """
    return (log.filter(F.col("topic").isin(*[t.topic for t in tables]) & F.col("value").isNotNull())
            .select("topic", "partition", "offset", "value", "ingested_at")
            .dropDuplicates(["topic", "partition", "offset"]))


def _by_table(values: dict[str, F.Column]) -> F.Column:
    expr = None
    for name, v in values.items():
        expr = (F.when(F.col("table_name") == name, v) if expr is None
                else expr.when(F.col("table_name") == name, v))
    return expr


def is_json_object(value: F.Column) -> F.Column:
    """Whether a text is one JSON object and nothing else; parsers stop at its closing brace."""
    # In a list before another element, text behind the object shows.
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    return F.coalesce(alone & F.ltrim(value).startswith("{"), F.lit(False))


def exact_numbers(value: F.Column) -> F.Column:
    """The record as a variant if it may hold a number with more digits than a double keeps, else NULL."""
    # Points are rare, so the search is for them and then looks back.
    return F.when(value.rlike(r"\.(?<=[0-9]{13}\.)"), F.try_parse_json(value))


def decode_records(records: DataFrame, tables=SOURCE_TABLES) -> DataFrame:
    """Typed wide rows for deduplicated source records, with ``reason`` for those set aside.

    Two projections: typed values first, then the error flags, which read the
    typed columns instead of repeating their expressions. If all records are of a few ``tables``,
    only their fields are parsed; the columns of others are there, but NULL.
    """
    named = {c.name for t in tables for c in t.columns}
    schema = T.StructType([f for f in RAW_SCHEMA if f.name in named or f.name not in UNION_COLUMNS])
    j = F.from_json("value", schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    parsed = (records.withColumn("table_name", F.substring_index("topic", ".", -1))
              .withColumn("j", j).withColumn("exact", exact_numbers(F.col("value"))))
    typed = []
    for name, col in UNION_COLUMNS.items():
        if name not in named:
            typed.append(F.lit(None).cast(col.spark_type).alias(name))
            continue
        text = F.col("j").getField(name)
        if col.kind in (DEC, COORD):   # from_json renders numbers by way of a double
            text = F.coalesce(F.try_variant_get("exact", f"$.{name}", "string"), text)
        value, _ = parse_wire_value(text, col)
        own = F.col("table_name").isin(*COLUMN_OWNERS[name])
        typed.append(F.when(own, value).cast(col.spark_type).alias(name))
    ts_ms = F.col("j.__source_ts_ms")
    source_ts = F.when(ts_ms.rlike(INTEGER_RE),
                       F.timestamp_add("MILLISECOND", ts_ms.try_cast("bigint"), epoch_ntz()))
    step1 = parsed.select(
        "topic", "partition", "offset", "ingested_at", "table_name", "value", "j",
        F.coalesce(F.col("j.__op"), F.lit("r")).alias("op"),
        source_ts.alias("source_ts"),
        (F.col("j.__deleted") == "true").alias("deleted"), *typed)
    # Text is kept as it is, so only columns of other kinds can fail.
    bad = _by_table({t.name: reduce(or_, [F.col("j").getField(c.name).isNotNull() & F.col(c.name).isNull()
                                          for c in t.columns if c.kind not in (TEXT, UUID)]) for t in tables})
    not_json = F.col("j").isNull() | F.col(f"j.{CORRUPT}").isNotNull() | ~is_json_object(F.col("value"))
    reason = F.when(not_json, F.lit("not_json")).when(bad, F.lit("bad_value"))
    row_id = _by_table({t.name: F.col(t.serial) for t in tables})
    bkey = _by_table({t.name: (F.col(t.change_key) if t.change_key else F.lit(None).cast("string"))
                      for t in tables})
    step2 = step1.withColumn("reason", reason)
    return (step2.select(
        *[c for c in step2.columns if c not in ("j", "value")],
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        row_id.cast("bigint").alias("row_id"), bkey.cast("string").alias("business_key")))


def change_events(staged: DataFrame) -> DataFrame:
    """One row per decoded record with its operation, source time and row identifiers."""
    return staged.filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "table_name", "op", "source_ts", "row_id",
        "business_key", "deleted")


def quarantined(staged: DataFrame) -> DataFrame:
    """Records set aside, with the reason and the raw text."""
    return staged.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value")


def table_changes(staged: DataFrame, table: SourceTable | str) -> DataFrame:
    """Decoded records of one source table: change metadata plus its typed columns."""
    t = TABLES_BY_NAME[table] if isinstance(table, str) else table
    return (staged.filter((F.col("table_name") == t.name) & F.col("reason").isNull())
            .select(*CHANGE_META, *[c.name for c in t.columns]))


def unwrap_envelopes(log: DataFrame) -> DataFrame:
    """Change records in envelope form to the flat form the decoder reads.

    An envelope is ``{"before": {...}, "after": {...}, "op": "c", "source": {"ts_ms": n}}``. The row
    is the after-image or, where that is missing or null, the before-image: then the row was deleted,
    whatever ``op`` says. The flat value is that image plus ``__op``, ``__source_ts_ms`` and
    ``__deleted``. Numbers keep all their digits. A value that is no envelope stays as it is.
    """
    whole = F.when(is_json_object(F.col("value")), F.try_parse_json("value"))
    part = lambda path: F.try_variant_get("_whole", path, "string")
    read = log.withColumn("_whole", whole).withColumns({
        "_after": part("$.after"), "_before": part("$.before"), "_op": part("$.op"), "_ts": part("$.source.ts_ms")})
    image = F.coalesce("_after", "_before")
    op = F.concat(F.lit('"'), F.regexp_replace("_op", r'(["\\])', r"\\$1"), F.lit('"'))
    meta = F.concat(F.lit('"__op":'), F.coalesce(op, F.lit("null")), F.lit(',"__source_ts_ms":'), F.coalesce("_ts", F.lit("null")),
                    F.when(F.col("_after").isNull(), ',"__deleted":"true"}').otherwise(',"__deleted":"false"}'))
    opened = F.regexp_replace(image, r"\}$", "")
    flat = F.when(image.startswith("{"), F.concat(opened, F.when(opened == "{", "").otherwise(","), meta))
    return read.withColumn("value", F.coalesce(flat, F.col("value"))).select(*log.columns)
