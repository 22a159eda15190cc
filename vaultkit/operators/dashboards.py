"""Dashboard queries over the two marts.

Rankings use ordered limits (a per-task top-k followed by a merge), never a
global window; shares divide by the overall total taken as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.functions.calendar import month_start, round_ratio

TOP_K = 5


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def purchases_by_month(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy(month_start(F.col("purchase_date")).alias("month"))
            .agg(F.sum("total_purchase_amount").cast("decimal(18,2)").alias("total_purchase_amount"),
                 F.sum("purchase_qty").cast("decimal(18,2)").alias("purchase_qty")))


def top_products(purchases: DataFrame, k: int = TOP_K) -> DataFrame:
    per = (purchases.groupBy("product_id")
           .agg(F.max("product_name").alias("product_name"),
                F.sum("total_purchase_amount").cast("decimal(18,2)").alias("total_purchase_amount"),
                F.sum("purchase_qty").cast("decimal(18,2)").alias("purchase_qty")))
    order = [F.col("total_purchase_amount").desc_nulls_last(), F.col("product_id").asc()]
    return _ranked(per, order, k).select("rank", "product_id", "product_name",
                                         "total_purchase_amount", "purchase_qty")


def top_suppliers(purchases: DataFrame, k: int = TOP_K) -> DataFrame:
    per = (purchases.groupBy("supplier_id")
           .agg(F.sum("total_purchase_amount").cast("decimal(18,2)").alias("total_purchase_amount"),
                F.sum("purchase_qty").cast("decimal(18,2)").alias("purchase_qty")))
    order = [F.col("total_purchase_amount").desc_nulls_last(), F.col("supplier_id").asc()]
    return _ranked(per, order, k).select("rank", "supplier_id", "total_purchase_amount",
                                         "purchase_qty")


def category_share(purchases: DataFrame) -> DataFrame:
    total = purchases.agg(F.sum("total_purchase_amount")).scalar()
    per = (purchases.groupBy("category")
           .agg(F.sum("total_purchase_amount").alias("_amount")))
    return per.select(
        "category", F.col("_amount").cast("decimal(18,2)").alias("total_purchase_amount"),
        round_ratio(F.col("_amount") * 100, total, "decimal(5,2)").alias("share_pct"))


def avg_price_by_category(purchases: DataFrame) -> DataFrame:
    per = (purchases.groupBy("category")
           .agg(F.sum("total_purchase_amount").alias("_amount"), F.sum("purchase_qty").alias("_qty")))
    return per.select("category", round_ratio(F.col("_amount"), F.col("_qty")).alias("avg_price"))


def orders_by_warehouse_day(delivery: DataFrame) -> DataFrame:
    return delivery.select("shipment_date", "warehouse_id", "warehouse_name", "order_count")


def processing_time_trend(delivery: DataFrame) -> DataFrame:
    return delivery.select("warehouse_id", "warehouse_name", "shipment_date",
                           "avg_processing_time_min")


def delayed_share(delivery: DataFrame) -> DataFrame:
    per = (delivery.groupBy("warehouse_id")
           .agg(F.sum("delayed_orders_count").cast("bigint").alias("delayed_orders_count"),
                F.sum("order_count").cast("bigint").alias("order_count")))
    return per.withColumn("delayed_pct",
                          round_ratio(F.col("delayed_orders_count") * 100, F.col("order_count")))


def volume_by_warehouse(delivery: DataFrame) -> DataFrame:
    return (delivery.groupBy("warehouse_id")
            .agg(F.sum("total_shipment_qty").cast("decimal(18,2)").alias("total_shipment_qty")))


def processing_time_by_day(delivery: DataFrame) -> DataFrame:
    timed = delivery.filter(F.col("avg_processing_time_min").isNotNull())
    per = (timed.groupBy("shipment_date")
           .agg(F.sum(F.col("avg_processing_time_min") * F.col("order_count")).alias("_w"),
                F.sum("order_count").alias("_n")))
    return per.select("shipment_date", round_ratio(F.col("_w"), F.col("_n"))
                      .alias("avg_processing_time_min"))


def top_customer_days(delivery: DataFrame, k: int = TOP_K) -> DataFrame:
    per = (delivery.groupBy("shipment_date")
           .agg(F.sum("unique_customers_count").cast("bigint").alias("customers")))
    order = [F.col("customers").desc_nulls_last(), F.col("shipment_date").asc()]
    return _ranked(per, order, k).select("rank", "shipment_date", "customers")
