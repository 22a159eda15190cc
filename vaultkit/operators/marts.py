"""Marts built from current vault versions, joined on business keys.

purchase_analytics: quantity, amount and mean unit price per order date and
product. warehouse_delivery: orders, volume, delays, customers and processing
time per dispatch date and warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.calendar import minutes_between, round_ratio

PURCHASE_COLUMNS = ("purchase_date", "product_id", "supplier_id", "product_name", "category",
                    "supplier_name", "purchase_qty", "total_purchase_amount", "avg_unit_price")
DELIVERY_COLUMNS = ("shipment_date", "warehouse_id", "warehouse_name", "order_count",
                    "total_shipment_qty", "delayed_orders_count", "unique_customers_count",
                    "avg_processing_time_min")


def current_rows(sat: DataFrame) -> DataFrame:
    return sat.filter(F.col("is_current") == 1)


def purchase_analytics(lnk_order_product: DataFrame, order_current: DataFrame,
                       hub_product: DataFrame, product_current: DataFrame,
                       item_current: DataFrame) -> DataFrame:
    """Daily purchases per product, from the order-product link and current versions.

    Items attach to the link by order and SKU (an order may list a SKU twice,
    so items are versioned by item id and both rows count). The product's
    current name, category and brand are used; a NULL brand is 'unknown'.
    """
    items = item_current.select(
        F.col("lnk_order_product_bk").alias("hub_order_bk"),
        F.col("product_sku").alias("hub_product_bk"), "quantity", "total_price", "unit_price")
    orders = (order_current.select("hub_order_bk", "order_date")
              .filter(F.col("order_date").isNotNull()))
    products = product_current.select("hub_product_bk", "product_name", "category", "brand")
    hub = hub_product.select(F.col("product_sku").alias("hub_product_bk"))
    rows = (lnk_order_product.select("hub_order_bk", "hub_product_bk")
            .join(items, ["hub_order_bk", "hub_product_bk"])
            .join(orders, "hub_order_bk")
            .join(hub, "hub_product_bk")
            .join(products, "hub_product_bk"))
    supplier = F.coalesce(F.col("brand"), F.lit("unknown"))
    agg = (rows.groupBy(F.col("order_date").alias("purchase_date"),
                        F.col("hub_product_bk").alias("product_id"),
                        "product_name", "category", supplier.alias("supplier_id"))
           .agg(F.sum("quantity").alias("_qty"), F.sum("total_price").alias("_amount"),
                F.sum("unit_price").alias("_price_sum"), F.count("unit_price").alias("_price_n")))
    return agg.select(
        "purchase_date", "product_id", "supplier_id", "product_name", "category",
        F.col("supplier_id").alias("supplier_name"),
        F.col("_qty").cast("decimal(18,2)").alias("purchase_qty"),
        F.col("_amount").cast("decimal(18,2)").alias("total_purchase_amount"),
        round_ratio(F.col("_price_sum"), F.col("_price_n")).alias("avg_unit_price"))


def warehouse_delivery(shipment_current: DataFrame, lnk_shipment_warehouse: DataFrame,
                       hub_warehouse: DataFrame, warehouse_current: DataFrame,
                       order_current: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Per dispatch date and warehouse; a shipment linked to two warehouses counts under both.

    The order is the shipment satellite's own order key (left join: a missing
    order still counts as an order, but not as a customer or a processing time).
    The aggregate runs in two steps — per (date, warehouse, order) first — so the
    two distinct counts need no row expansion.
    """
    s = shipment_current.filter(F.col("dispatched_date").isNotNull())
    if date_from is not None:
        s = s.filter(F.col("dispatched_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        s = s.filter(F.col("dispatched_date") <= F.lit(date_to).cast("date"))
    s = s.select("hub_shipment_bk", "order_external_id", "volume_cubic_cm", "dispatched_date",
                 "estimated_delivery_date", "actual_delivery_date")
    wh = hub_warehouse.select(F.col("warehouse_code").alias("hub_warehouse_bk"))
    names = warehouse_current.select("hub_warehouse_bk", "warehouse_name")
    orders = order_current.select(F.col("hub_order_bk").alias("order_external_id"),
                                  "user_external_id", "order_date")
    rows = (s.join(lnk_shipment_warehouse.select("hub_shipment_bk", "hub_warehouse_bk"),
                   "hub_shipment_bk")
            .join(wh, "hub_warehouse_bk")
            .join(names, "hub_warehouse_bk", "left")
            .join(orders, "order_external_id", "left"))
    minutes = F.when(F.col("order_date").isNotNull(),
                     minutes_between(F.col("order_date"), F.col("dispatched_date")))
    late = F.col("actual_delivery_date") > F.col("estimated_delivery_date")
    per_order = (rows.groupBy("dispatched_date", "hub_warehouse_bk", "warehouse_name",
                              "order_external_id", "user_external_id")
                 .agg(F.sum("volume_cubic_cm").alias("_vol"), F.count_if(late).alias("_late"),
                      F.sum(minutes).alias("_min_sum"), F.count(minutes).alias("_min_n")))
    agg = (per_order.groupBy("dispatched_date", "hub_warehouse_bk", "warehouse_name")
           .agg(F.count("order_external_id").alias("_orders"),
                F.sum("_vol").alias("_vol"), F.sum("_late").alias("_late"),
                F.count_distinct("user_external_id").alias("_users"),
                F.sum("_min_sum").alias("_min_sum"), F.sum("_min_n").alias("_min_n")))
    return agg.select(
        F.col("dispatched_date").alias("shipment_date"),
        F.col("hub_warehouse_bk").alias("warehouse_id"), "warehouse_name",
        F.col("_orders").cast("int").alias("order_count"),
        F.col("_vol").cast("decimal(18,2)").alias("total_shipment_qty"),
        F.col("_late").cast("int").alias("delayed_orders_count"),
        F.col("_users").cast("int").alias("unique_customers_count"),
        round_ratio(F.col("_min_sum"), F.col("_min_n")).alias("avg_processing_time_min"))
