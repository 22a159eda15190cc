"""Reports across orders, parcels and products: fulfilment, warehouse backlog, baskets and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.functions.calendar import round_ratio

AMOUNT = "decimal(28,2)"


def order_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """When all parcels of each order had arrived, and how late against the promised date.

    Takes the current versions of both. Every order has a row, also without parcels; ``last_delivered``
    stays NULL until each parcel has arrived. Days late are negative for early orders.
    """
    parcels = shipments.groupBy("order_external_id").agg(
        F.count(F.lit(1)).alias("parcels"), F.count("actual_delivery_date").alias("delivered_parcels"),
        F.min("dispatched_date").alias("first_dispatched"), F.max("actual_delivery_date").alias("_last"))
    rows = (orders.select(F.col("hub_order_bk").alias("order_external_id"), "order_date", "status", "expected_delivery_date")
            .join(parcels, "order_external_id", "left")
            .withColumn("last_delivered", F.when(F.col("parcels") == F.col("delivered_parcels"), F.col("_last"))))
    return rows.select(
        "order_external_id", "order_date", "status", "expected_delivery_date",
        F.coalesce("parcels", F.lit(0)).alias("parcels"), F.coalesce("delivered_parcels", F.lit(0)).alias("delivered_parcels"),
        "first_dispatched", "last_delivered", F.date_diff("last_delivered", "order_date").alias("fulfilment_days"),
        F.date_diff("last_delivered", "expected_delivery_date").alias("days_late"))


def warehouse_backlog(shipments: DataFrame, lnk_shipment_warehouse: DataFrame) -> DataFrame:
    """Shipments and volume that wait for dispatch in each warehouse, on every day that changes them.

    A shipment waits from its creation until the day before its dispatch. One dispatched on the day it
    was created, or before, never waits but counts on both days.
    """
    created, dispatched = F.col("created_date"), F.col("dispatched_date")
    waits = (dispatched.isNull() | (dispatched > created)).cast("long")
    volume = F.coalesce("volume_cubic_cm", F.lit(0)).cast(AMOUNT)
    step = lambda day, c, d, sign: F.struct(
        day.alias("backlog_date"), F.lit(c).cast("long").alias("created"), F.lit(d).cast("long").alias("dispatched"),
        (waits * sign).alias("waiting"), F.when(waits == 1, volume * sign).otherwise(0).cast(AMOUNT).alias("volume"))
    steps = (shipments.filter(created.isNotNull())
             .join(lnk_shipment_warehouse.select("hub_shipment_bk", F.col("hub_warehouse_bk").alias("warehouse_id")), "hub_shipment_bk")
             .select("warehouse_id", F.explode(F.array(step(created, 1, 0, 1), step(dispatched, 0, 1, -1))).alias("s"))
             .select("warehouse_id", "s.*").filter(F.col("backlog_date").isNotNull()))
    days = steps.groupBy("warehouse_id", "backlog_date").agg(
        *[F.sum(c).alias(c) for c in ("created", "dispatched", "waiting", "volume")])
    # One row per warehouse and day, so a warehouse's window is as long as its calendar.
    so_far = Window.partitionBy("warehouse_id").orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("warehouse_id", "backlog_date", F.col("created").alias("created_count"), F.col("dispatched").alias("dispatched_count"),
                       F.sum("waiting").over(so_far).alias("waiting_count"), F.sum("volume").over(so_far).cast(AMOUNT).alias("waiting_volume"))


def bought_together(items: DataFrame, partners: int = 10) -> DataFrame:
    """For each product, the other products that most orders contain together with it.

    Takes the current item versions. Pairs are counted once, in name order, and summed up before they
    move. An order of any size gives at most as many pairs as there are pairs of products.
    """
    baskets = (items.select(F.col("lnk_order_product_bk").alias("order"), "product_sku").dropna().distinct())
    totals = baskets.groupBy("product_sku").agg(F.count(F.lit(1)).alias("orders_total"))
    pairs = (baskets.join(baskets.select("order", F.col("product_sku").alias("other_sku")), "order")
             .filter(F.col("product_sku") < F.col("other_sku"))
             .groupBy("product_sku", "other_sku").agg(F.count(F.lit(1)).alias("orders_together")))
    both = (pairs.select(F.explode(F.array(F.struct("product_sku", "other_sku"),
                                           F.struct(F.col("other_sku").alias("product_sku"), F.col("product_sku").alias("other_sku")))).alias("p"),
                         "orders_together").select("p.*", "orders_together"))
    best = Window.partitionBy("product_sku").orderBy(F.desc("orders_together"), "other_sku")
    return (both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= partners).join(totals, "product_sku")
            .select("product_sku", "rank", "other_sku", "orders_together", "orders_total",
                    round_ratio(F.col("orders_together") * 100, F.col("orders_total"), "decimal(5,2)").alias("share_pct")))


def reconcile_purchases(mart: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Dates and products whose quantity or amount differs between the purchase mart and the source rows.

    Several order rows may share a key; an item then counts under each. Both sides are summed up
    by key before they meet, so a busy key does not multiply rows.
    """
    sold = (items.filter(F.col("product_sku").isNotNull()).groupBy("order_external_id", F.col("product_sku").alias("product_id"))
            .agg(F.sum("quantity").cast(AMOUNT).alias("qty"), F.sum("total_price").cast(AMOUNT).alias("amount")))
    dated = (orders.filter(F.col("order_date").isNotNull()).groupBy("order_external_id", F.col("order_date").alias("purchase_date"))
             .agg(F.count(F.lit(1)).cast("decimal(9,0)").alias("times")))
    source = (sold.join(dated, "order_external_id").groupBy("purchase_date", "product_id")
              .agg(F.sum(F.col("qty") * F.col("times")).cast(AMOUNT).alias("source_qty"),
                   F.sum(F.col("amount") * F.col("times")).cast(AMOUNT).alias("source_amount"), F.lit(True).alias("in_source")))
    stored = mart.groupBy("purchase_date", "product_id").agg(
        F.sum("purchase_qty").cast(AMOUNT).alias("mart_qty"), F.sum("total_purchase_amount").cast(AMOUNT).alias("mart_amount"),
        F.lit(True).alias("in_mart"))
    same = F.col("mart_qty").eqNullSafe(F.col("source_qty")) & F.col("mart_amount").eqNullSafe(F.col("source_amount"))
    finding = (F.when(F.col("in_source").isNull(), "only_in_mart").when(F.col("in_mart").isNull(), "only_in_source")
               .when(~same, "different"))
    return (stored.join(source, ["purchase_date", "product_id"], "full").withColumn("finding", finding)
            .filter(F.col("finding").isNotNull())
            .select("purchase_date", "product_id", "finding", "mart_qty", "mart_amount", "source_qty", "source_amount"))
