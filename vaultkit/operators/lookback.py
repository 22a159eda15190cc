"""Questions to the stored history: the vault at a point in time, prices at the time of sale, status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.functions.calendar import round_ratio
from vaultkit.model import HUBS, SATELLITES, SatelliteSpec
from vaultkit.operators.history import last_before


def valid_at(satellite: DataFrame, time) -> DataFrame:
    """A satellite's versions valid at a time, with all their attributes: one per key at most."""
    t = F.lit(time).cast("timestamp_ntz")
    return satellite.filter((F.col("load_dts") <= t) & (F.col("load_end_dts").isNull() | (F.col("load_end_dts") > t)))


def vault_as_of(tables: dict[str, DataFrame], time) -> DataFrame:
    """The version of every satellite valid at a time, joined to its hub, items to their order-product link."""
    out = None
    for s in SATELLITES:
        rows = valid_at(tables[s.name], time)
        if s.version_key:
            parent = tables["lnk_order_product"].select(
                F.col("hub_order_bk").alias(s.parent_column), F.col("hub_product_bk").alias("product_sku"), F.col("load_dts").alias("known_since"))
            rows = rows.join(parent, [s.parent_column, "product_sku"])
        else:
            hub = next(h for h in HUBS if h.source == s.source)
            rows = rows.join(tables[hub.name].select(F.col(hub.key).alias(s.parent_column), F.col("load_dts").alias("known_since")), s.parent_column)
        part = rows.select(F.lit(s.name).alias("satellite"), F.col(s.key_columns[0]).cast("string").alias("version_key"),
                           F.col(s.parent_column).alias("parent_bk"), "known_since", "seq", "load_dts", "load_end_dts", "hash_diff")
        out = part if out is None else out.unionByName(part)
    return out


def sales_vs_list_price(items: DataFrame, products: DataFrame) -> DataFrame:
    """What was paid per product against the list price valid when each item was first seen.

    ``items`` and ``products`` are the item and product satellites with all their versions. Only items
    with a quantity, a total and a list price enter the amounts.
    """
    sold = items.groupBy("order_item_id").agg(F.min("load_dts").alias("load_dts"))
    current = items.filter((F.col("is_current") == 1) & F.col("product_sku").isNotNull()).select("order_item_id", "product_sku", "quantity", "total_price")
    prices = products.select(F.col("hub_product_bk").alias("product_sku"), "load_dts", "ev_ord", "price")
    priced = last_before(current.join(sold, "order_item_id"), prices, "product_sku", "load_dts", "price", order=["ev_ord"])
    known = F.col("quantity").isNotNull() & F.col("total_price").isNotNull() & F.col("price").isNotNull()
    listed = F.col("quantity").cast("decimal(10,0)") * F.col("price")
    sums = priced.groupBy("product_sku").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(known).alias("priced_items"),
        F.sum(F.when(known, F.col("total_price"))).cast("decimal(28,2)").alias("paid_amount"),
        F.sum(F.when(known, listed)).cast("decimal(28,2)").alias("list_amount"))
    above = (F.col("paid_amount") - F.col("list_amount")) * 100
    return sums.withColumn("deviation_pct", round_ratio(above, F.col("list_amount")))


def keys_gone_at_source(hub: DataFrame, events: DataFrame, satellite: DataFrame, spec) -> DataFrame:
    """A hub's keys that no source row carries any more, deleted or renamed.

    ``events`` are those of the hub's source table, deletes included. A source row is a serial id; it
    carries the key of its last event, unless that deleted it.
    """
    serial, key = events.columns[0], spec.key
    gone = (F.col("op") == "d") | F.coalesce(F.col("deleted"), F.lit(False))
    carried = (events.groupBy(serial).agg(F.max_by(F.struct(F.col(key).alias("key"), gone.alias("gone")), "ev_ord").alias("last"))
               .filter(~F.col("last.gone") & F.col("last.key").isNotNull()).select(F.col("last.key").alias(key)).distinct())
    lost = hub.select(key).join(carried, key, "left_anti")
    # Lost keys are few, so their last events are looked up for them alone.
    last = (events.join(lost, key, "left_semi").groupBy(key).agg(F.max_by(gone, "ev_ord").alias("gone")))
    sat: SatelliteSpec = next(s for s in SATELLITES if s.source == spec.source)
    since = satellite.filter(F.col("is_current") == 1).select(F.col(sat.parent_column).alias(key), F.col("load_dts").alias("current_since"))
    return lost.join(last, key, "left").join(since, key, "left").select(
        F.lit(spec.name).alias("hub"), F.col(key).alias("business_key"),
        F.when(F.col("gone"), "deleted").otherwise("renamed").alias("reason"), "current_since")


def latest_records(changes: DataFrame, *required: str) -> DataFrame:
    """Each row of a history table as last logged, without deletes and rows that lack a required column."""
    place = F.struct("partition", "offset")
    return (changes.filter((F.col("op") != "d") & F.col("history_id").isNotNull()).groupBy("history_id")
            .agg(F.max_by(F.struct(*[c for c in changes.columns if c != "history_id"]), place).alias("_row"))
            .select("history_id", "_row.*").dropna(subset=list(required)))


def shipment_status_timeline(changes: DataFrame) -> DataFrame:
    """Every shipment's status changes by the time they happened, with the minutes spent in each status."""
    rows = latest_records(changes, "shipment_external_id")
    # A shipment has a handful of changes, so a window per shipment stays small.
    w = Window.partitionBy("shipment_external_id").orderBy(F.col("changed_at").asc_nulls_last(), "history_id")
    left = F.lead("changed_at").over(w)
    return rows.select("history_id", "shipment_external_id", F.row_number().over(w).alias("position"), "old_status", "new_status",
                       "location_code", "changed_at", left.alias("left_at")).withColumn(
        "minutes_in_status", F.timestamp_diff("MINUTE", F.col("changed_at"), F.col("left_at")))


def order_status_funnel(changes: DataFrame) -> DataFrame:
    """How many orders reached each status for the first time, per day."""
    reached = (latest_records(changes, "order_external_id", "new_status", "changed_at")
               .groupBy("order_external_id", "new_status").agg(F.min("changed_at").alias("at")))
    return reached.groupBy(F.to_date("at").alias("status_date"), F.col("new_status").alias("status")).agg(F.count(F.lit(1)).alias("orders"))
