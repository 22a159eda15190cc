"""Type-2 history from ordered events, split so that no key is bound to one task.

A satellite keeps a new version whenever an event's hash differs from the
event before it (A, A, B, A gives three versions). A version starts at the
running maximum of source time over the key's versions and ends where the next
version starts.

Most keys have few events, so one window by key finds their versions and each
event moves once. A plain window would put all events of a busy key (one
product may carry a large share of the log) into one task, so the windows of
busy keys are partitioned by (key, slice) instead. Slices are order-preserving
pieces of a key's history (see ``vaultkit.operators.events``), and the few
values that cross a slice boundary (the last hash of a slice, the running
maximum, the next slice's first start) come from a per-slice summary, itself
windowed by key. That summary has one row per (key, slice), so even the hottest
key has only as many summary rows as it has slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Events from which on a key is busy; fewer fit easily into one task.
BUSY_EVENTS = 100_000


def _w(keys, chunk, ordc):
    return Window.partitionBy(*keys, chunk).orderBy(ordc)


def by_traffic(events: DataFrame, keys, history, busy_events: int | None = None) -> DataFrame:
    """``history(events, sliced)`` of the usual keys, not sliced, and of the busy ones, sliced."""
    limit = BUSY_EVENTS if busy_events is None else busy_events
    # Keys are told apart by a hash: where two share one, both may count as busy, which changes no row.
    marked = events.withColumn("_key", F.xxhash64(*keys))
    counted = marked.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    # There are at most as many busy keys as the limit goes into the number of events.
    busy = F.broadcast(counted.filter(F.col("_n") > limit).select("_key"))
    usual, sliced = [history(marked.join(busy, "_key", how).drop("_key"), how == "left_semi")
                     for how in ("left_anti", "left_semi")]
    return usual.unionByName(sliced)


def change_points(events: DataFrame, keys, hash_col="hash_diff", ord_col="ev_ord",
                  chunk_col="ev_chunk", part=None, sliced=True) -> DataFrame:
    """Events whose hash differs from the key's previous event (the first event included).

    ``part`` tells the log partition from a slice id. With it, the first event a key has in a
    partition stays even if its hash is that of the partition before: a later batch may put
    events between the two. The added column ``starts`` is true only for real changes.
    """
    if not sliced:
        w = Window.partitionBy(*keys).orderBy(ord_col)
        opens = F.lit(False) if part is None else ~F.lag(part(F.col(chunk_col))).over(w).eqNullSafe(part(F.col(chunk_col)))
        return (events.withColumns({"_prev_h": F.lag(hash_col).over(w), "_opens": opens})
                .withColumn("starts", F.col("_prev_h").isNull() | (F.col("_prev_h") != F.col(hash_col)))
                .filter(F.col("starts") | F.col("_opens")).drop("_prev_h", "_opens"))
    w = _w(keys, chunk_col, ord_col)
    local = (events
             .withColumn("_prev_h", F.lag(hash_col).over(w))
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    per_chunk = (local.filter(F.col("_is_last"))
                 .select(*keys, chunk_col, F.col(hash_col).alias("_last_h")))
    wk = Window.partitionBy(*keys).orderBy(chunk_col)
    opens = (F.lit(False) if part is None else
             ~F.lag(part(F.col(chunk_col))).over(wk).eqNullSafe(part(F.col(chunk_col))))
    carry = per_chunk.select(*keys, chunk_col, F.lag("_last_h").over(wk).alias("_carry_h"),
                             opens.alias("_opens"))
    prev = F.when(F.col("_rn") == 1, F.col("_carry_h")).otherwise(F.col("_prev_h"))
    return (local.join(carry, [*keys, chunk_col], "left")
            .withColumn("starts", prev.isNull() | (prev != F.col(hash_col)))
            .filter(F.col("starts") | (F.col("_opens") & (F.col("_rn") == 1)))
            .drop("_prev_h", "_rn", "_is_last", "_carry_h", "_opens"))


def version_intervals(events: DataFrame, keys, ts_col="source_ts", ord_col="ev_ord",
                      chunk_col="ev_chunk", sliced=True) -> DataFrame:
    """load_dts, load_end_dts and is_current for the events that start a version; null for others."""
    parts = [*keys, chunk_col] if sliced else list(keys)
    w = Window.partitionBy(*parts).orderBy(ord_col)
    start = F.when(F.col("starts"), F.struct(F.col(ts_col).alias("ts")))
    window = f"OVER (PARTITION BY {', '.join(parts)} ORDER BY {ord_col})"
    local = (events.withColumn("_start", start)
             .withColumn("_run_ts", F.max("_start.ts").over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_next", F.expr(f"lead(_start) IGNORE NULLS {window}")))
    load_dts, following = F.col("_run_ts"), F.col("_next")
    if sliced:
        per_chunk = local.filter("starts").groupBy(*keys, chunk_col).agg(
            F.max(ts_col).alias("_chunk_max"), F.min_by("_start", ord_col).alias("_first"))
        wk = Window.partitionBy(*keys).orderBy(chunk_col)
        carry = per_chunk.select(
            *keys, chunk_col,
            F.max("_chunk_max").over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_max"),
            F.lead("_first").over(wk).alias("_next_first"))
        local = local.join(carry, [*keys, chunk_col], "left")
        load_dts, following = F.greatest("_run_ts", "_prior_max"), F.coalesce("_next", "_next_first")
    return (local.withColumn("load_dts", F.when(F.col("starts"), load_dts))
            .withColumn("load_end_dts", F.when(F.col("starts") & following.isNotNull(),
                                               F.greatest(F.col("load_dts"), following["ts"])))
            .withColumn("is_current", F.when(F.col("starts"), following.isNull().cast("tinyint")))
            .drop("_start", "_run_ts", "_next", "_prior_max", "_next_first"))


def type2_versions(events: DataFrame, keys, hash_col="hash_diff", ts_col="source_ts",
                   ord_col="ev_ord", chunk_col="ev_chunk") -> DataFrame:
    """Change detection followed by interval closing."""
    return version_intervals(change_points(events, keys, hash_col, ord_col, chunk_col),
                             keys, ts_col, ord_col, chunk_col).drop("starts")


def neighbours(df: DataFrame, keys, prev_cols=(), next_cols=(), ord_col="ev_ord",
               chunk_col="ev_chunk") -> DataFrame:
    """Each row with its key's previous values (``prev_<c>``) and next values (``next_<c>``).

    Sliced like the history itself: a window per (key, slice), with the values
    at slice boundaries carried over by a per-slice summary windowed by key.
    ``has_next`` tells whether a following row exists.
    """
    w = _w(keys, chunk_col, ord_col)
    local = df
    for c in prev_cols:
        local = local.withColumn(f"_p_{c}", F.lag(c).over(w))
    for c in next_cols:
        local = local.withColumn(f"_n_{c}", F.lead(c).over(w))
    local = (local.withColumn("_rn", F.row_number().over(w))
             .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    aggs = [F.max(F.when(F.col("_is_last"), F.col(c))).alias(f"_last_{c}") for c in prev_cols]
    aggs += [F.max(F.when(F.col("_rn") == 1, F.col(c))).alias(f"_first_{c}") for c in next_cols]
    per_chunk = local.groupBy(*keys, chunk_col).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    wk = Window.partitionBy(*keys).orderBy(chunk_col)
    carry = per_chunk.select(
        *keys, chunk_col,
        *[F.lag(f"_last_{c}").over(wk).alias(f"_cp_{c}") for c in prev_cols],
        *[F.lead(f"_first_{c}").over(wk).alias(f"_cn_{c}") for c in next_cols],
        F.lead(F.lit(1)).over(wk).isNotNull().alias("_next_chunk"))
    out = local.join(carry, [*keys, chunk_col], "left")
    for c in prev_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_cp_{c}"))
                             .otherwise(F.col(f"_p_{c}")))
    for c in next_cols:
        out = out.withColumn(f"next_{c}", F.when(F.col("_is_last"), F.col(f"_cn_{c}"))
                             .otherwise(F.col(f"_n_{c}")))
    out = out.withColumn("has_next", F.when(F.col("_is_last"), F.col("_next_chunk"))
                         .otherwise(F.lit(True)))
    drop = ["_rn", "_is_last", "_next_chunk", *[f"_p_{c}" for c in prev_cols],
            *[f"_n_{c}" for c in next_cols], *[f"_cp_{c}" for c in prev_cols],
            *[f"_cn_{c}" for c in next_cols]]
    return out.drop(*drop)


def last_before(asked: DataFrame, history: DataFrame, key: str, at: str, value: str, order=(), slice_by="DAY") -> DataFrame:
    """Each asked row with the last ``value`` of its key's history up to its time ``at`` (that time included).

    ``history`` has the same key and time columns; ``order`` breaks its ties. NULL where the key has no
    history by then. Rows of a key are split by calendar slices, and only the last value of each
    slice crosses over, so neither a hot key's questions nor its history meet in one task.
    """
    rows = asked.select(key, at, F.lit(1).alias("_asks"), F.struct(*asked.columns).alias("_row"))
    told = history.select(key, at, F.lit(0).alias("_asks"), F.struct(F.col(value).alias("v")).alias("_v"),
                          *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    both = rows.unionByName(told, allowMissingColumns=True).withColumn("_slice", F.date_trunc(slice_by, F.col(at)))
    ties = [f"_o{i}" for i in range(len(order))]
    w = (Window.partitionBy(key, "_slice").orderBy(at, "_asks", *ties)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(key, "_slice").agg(F.max_by("_v", F.when(F.col("_asks") == 0, F.struct(at, *ties))).alias("_last"))
               .select(key, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    here = both.withColumn("_here", F.last("_v", ignorenulls=True).over(w)).filter(F.col("_asks") == 1)
    return (here.join(carried, [key, "_slice"], "left")
            .select("_row.*", F.coalesce("_here", "_carried")["v"].alias(value)))
