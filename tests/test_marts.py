"""Mart and report rules on small made-up vault rows."""

import datetime as dt
from decimal import Decimal

from vaultkit.operators import cohorts, marts

D = dt.date


def test_purchases_count_every_item_of_a_repeated_sku(spark):
    link = spark.createDataFrame([("o1", "X"), ("o1", "Y")], "hub_order_bk string, hub_product_bk string")
    orders = spark.createDataFrame([("o1", D(2024, 1, 5))], "hub_order_bk string, order_date date")
    hub = spark.createDataFrame([("X",), ("Y",)], "product_sku string")
    prod = spark.createDataFrame([("X", "x", "c", None), ("Y", "y", "c", "B")],
                                 "hub_product_bk string, product_name string, category string, brand string")
    items = spark.createDataFrame(
        [("o1", "X", 1, Decimal("10.00"), Decimal("10.00")), ("o1", "X", 2, Decimal("9.99"), Decimal("19.98")),
         ("o1", "Y", 5, Decimal("1.00"), Decimal("5.00"))],
        "lnk_order_product_bk string, product_sku string, quantity int, unit_price decimal(18,2), "
        "total_price decimal(18,2)")
    got = {r["product_id"]: r for r in marts.purchase_analytics(link, orders, hub, prod, items).collect()}
    assert got["X"]["purchase_qty"] == Decimal("3.00") and got["Y"]["purchase_qty"] == Decimal("5.00")
    assert got["X"]["supplier_id"] == "unknown" and got["X"]["avg_unit_price"] == Decimal("10.00")
    assert got["X"]["total_purchase_amount"] == Decimal("29.98")


def test_delivery_counts_shipments_orders_and_customers(spark):
    ship = spark.createDataFrame(
        [("s1", "o1", Decimal("1.00"), D(2024, 1, 2), D(2024, 1, 5), D(2024, 1, 7)),
         ("s2", "o1", Decimal("2.00"), D(2024, 1, 2), D(2024, 1, 5), D(2024, 1, 8)),
         ("s3", "o9", Decimal("4.00"), D(2024, 1, 2), None, None)],
        "hub_shipment_bk string, order_external_id string, volume_cubic_cm decimal(18,2), "
        "dispatched_date date, estimated_delivery_date date, actual_delivery_date date")
    link = spark.createDataFrame([("s1", "W1"), ("s2", "W1"), ("s3", "W2")],
                                 "hub_shipment_bk string, hub_warehouse_bk string")
    hub = spark.createDataFrame([("W1",), ("W2",)], "warehouse_code string")
    names = spark.createDataFrame([("W1", "one")], "hub_warehouse_bk string, warehouse_name string")
    orders = spark.createDataFrame([("o1", "u1", D(2024, 1, 1))],
                                   "hub_order_bk string, user_external_id string, order_date date")
    got = {r["warehouse_id"]: r for r in marts.warehouse_delivery(ship, link, hub, names, orders).collect()}
    w1, w2 = got["W1"], got["W2"]
    assert (w1["order_count"], w1["delayed_orders_count"], w1["unique_customers_count"]) == (1, 2, 1)
    assert w1["avg_processing_time_min"] == Decimal("1440.00")
    assert (w2["order_count"], w2["unique_customers_count"], w2["avg_processing_time_min"]) == (1, 0, None)
    assert w2["warehouse_name"] is None


def test_cohort_months_and_horizon(spark):
    orders = spark.createDataFrame(
        [("u1", D(2024, 1, 31), Decimal("10.00"), None, None, None),
         ("u1", D(2024, 2, 1), Decimal("5.00"), Decimal("1.00"), None, Decimal("2.00")),
         ("u1", D(2024, 7, 1), Decimal("100.00"), None, None, None),
         ("u2", D(2024, 1, 10), Decimal("1.00"), None, None, None),
         ("u3", None, Decimal("7.00"), None, None, None)],
        "user_external_id string, order_date date, subtotal decimal(18,2), tax_amount decimal(18,2), "
        "shipping_cost decimal(18,2), discount_amount decimal(18,2)")
    row = cohorts.cohort_analysis(orders).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["cohort_size"], r["period_0_pct"], r["period_1_pct"], r["period_5_pct"]) == (
        2, Decimal("100.00"), Decimal("50.00"), Decimal("0.00"))
    assert r["total_cohort_revenue"] == Decimal("15.00")
    assert r["avg_revenue_per_customer"] == Decimal("7.50")
