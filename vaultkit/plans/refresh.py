"""Builds both marts from the vault and keeps them up to date as batches arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.operators import marts
from vaultkit.plans.warehouse import Warehouse

log = logging.getLogger("vaultkit")

# Business date and amount of each mart.
MARTS = {"purchase_analytics": ("purchase_date", "total_purchase_amount"),
         "warehouse_delivery": ("shipment_date", "total_shipment_qty")}


def purchase_rows(wh: Warehouse) -> DataFrame:
    """The purchase mart's rows from the vault's current versions."""
    return marts.purchase_analytics(
        wh.vault_table("lnk_order_product"), wh.current("sat_order_details"),
        wh.vault_table("hub_product"), wh.current("sat_product_details"),
        wh.current("sat_order_item_details"))


def delivery_rows(wh: Warehouse, days: list | None = None) -> DataFrame:
    """The delivery mart's rows from the vault's current versions, for all dates or only ``days``."""
    shipments = wh.current("sat_shipment_details")
    if days is not None:
        chosen = wh.spark.createDataFrame([(d,) for d in days], "dispatched_date date")
        shipments = shipments.join(F.broadcast(chosen), "dispatched_date", "left_semi")
    return marts.warehouse_delivery(
        shipments, wh.vault_table("lnk_shipment_warehouse"), wh.vault_table("hub_warehouse"),
        wh.current("sat_warehouse_details"), wh.current("sat_order_details"))


def read_mart(wh: Warehouse, mart: str) -> DataFrame:
    """A mart as stored."""
    rows = purchase_rows(wh) if mart == "purchase_analytics" else delivery_rows(wh)
    return wh.marts.read(mart, rows.schema, MARTS[mart][0])


def build_mart(wh: Warehouse, mart: str) -> None:
    """Replace a whole mart."""
    rows = purchase_rows(wh) if mart == "purchase_analytics" else delivery_rows(wh)
    wh.marts.replace(mart, rows, MARTS[mart][0], wh.last_batch())


def refresh_delivery_days(wh: Warehouse, days: list) -> None:
    """Replace some dates of the delivery mart; a date without shipments is left empty."""
    wh.marts.replace("warehouse_delivery", delivery_rows(wh, days), "shipment_date", wh.marts.built_with("warehouse_delivery"), days)


def affected_dispatch_days(wh: Warehouse, since: int) -> list | None:
    """Dispatch dates whose delivery rows may differ since a batch; None if that can't be told any more.

    A shipment counts under the dates of all its versions, as it may have left one date for
    another. It is affected by its own changes and links, by its order and by its warehouse.
    """
    touched = {t: wh.store.keys_since(t, since) for t in (
        "sat_shipment_details", "lnk_shipment_warehouse", "hub_warehouse", "sat_warehouse_details", "sat_order_details")}
    if any(keys is None for keys in touched.values()):
        return None
    warehouses = (touched["hub_warehouse"].select(F.col("warehouse_code").alias("hub_warehouse_bk"))
                  .unionByName(touched["sat_warehouse_details"]))
    of_warehouse = wh.vault_table("lnk_shipment_warehouse").join(warehouses, "hub_warehouse_bk", "left_semi")
    shipments = (touched["sat_shipment_details"].unionByName(touched["lnk_shipment_warehouse"].select("hub_shipment_bk"))
                 .unionByName(of_warehouse.select("hub_shipment_bk")))
    orders = touched["sat_order_details"].select(F.col("hub_order_bk").alias("order_external_id"))
    versions = (wh.vault_table("sat_shipment_details").filter(F.col("dispatched_date").isNotNull())
                .select("hub_shipment_bk", "order_external_id", "dispatched_date"))
    days = (versions.join(shipments, "hub_shipment_bk", "left_semi").select("dispatched_date")
            .unionByName(versions.join(orders, "order_external_id", "left_semi").select("dispatched_date")))
    return sorted(r[0] for r in days.distinct().collect())


def changed_days(before: DataFrame, after: DataFrame, date_column: str) -> list:
    """Business dates whose rows differ in any column."""
    differing = before.exceptAll(after).unionByName(after.exceptAll(before))
    return sorted(r[0] for r in differing.select(date_column).distinct().collect())


def refresh_marts(wh: Warehouse) -> DataFrame:
    """Bring both marts up to the vault's last batch and report the business dates that changed.

    The purchase mart is computed anew. Of the delivery mart, only dates that the new batches can
    affect are, and only dates that differ are replaced. Without new batches nothing is written.
    Returns mart, business_date, and rows and amount before and after.
    """
    report, last = None, wh.last_batch()
    for mart, (date_column, amount) in MARTS.items():
        before, since, days = read_mart(wh, mart), wh.marts.built_with(mart), []
        after, schema = before, before.schema
        if since != last:
            if mart == "purchase_analytics":
                candidates, rows = None, purchase_rows(wh)
            else:
                candidates = affected_dispatch_days(wh, since)
                rows = delivery_rows(wh, candidates)
            folder = wh.marts.write(mart, rows, date_column)
            after = wh.marts.folder_rows(mart, folder, schema)
            if candidates is not None:
                chosen = F.broadcast(wh.spark.createDataFrame([(d,) for d in candidates], f"{date_column} date"))
                before = before.join(chosen, date_column, "left_semi").select(*schema.names)
            days = changed_days(before, after, date_column)
            log.info("mart %s: %s rows written, %s dates differ", mart, after.count(), len(days))
            if mart == "purchase_analytics" and days:
                wh.marts.publish(mart, folder, last)
            else:
                wh.marts.publish(mart, folder if days else None, last, days)
        measured = lambda df, suffix: df.groupBy(F.col(date_column).alias("business_date")).agg(
            F.count(F.lit(1)).alias(f"rows_{suffix}"), F.sum(amount).cast("decimal(28,2)").alias(f"amount_{suffix}"))
        listed = wh.spark.createDataFrame([(d,) for d in days], "business_date date")
        part = (listed.join(measured(before, "before"), "business_date", "left").join(measured(after, "after"), "business_date", "left")
                .select(F.lit(mart).alias("mart"), "business_date", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                        F.coalesce("rows_after", F.lit(0)).alias("rows_after"), "amount_before", "amount_after"))
        report = part if report is None else report.unionByName(part)
    return report
