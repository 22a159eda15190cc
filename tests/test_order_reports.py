"""Order reports and field drift against row-by-row versions, on made-up rows."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from vaultkit.model import ORDERS
from vaultkit.operators import order_reports
from vaultkit.operators.changes import META_FIELDS
from vaultkit.operators.drift import schema_drift

day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)


def test_orders_are_fulfilled_with_their_last_parcel(spark):
    orders = spark.createDataFrame(
        [("a", day(0), "new", day(5)), ("b", day(1), "new", None), ("c", None, None, day(3)), ("d", day(2), "x", day(9))],
        "hub_order_bk string, order_date date, status string, expected_delivery_date date")
    parcels = spark.createDataFrame(
        [("a", day(1), day(4)), ("a", day(2), day(7)), ("b", None, day(3)), ("b", day(2), None), ("c", day(1), day(2)), ("zz", day(1), day(1)), (None, day(1), day(1))],
        "order_external_id string, dispatched_date date, actual_delivery_date date")
    assert rows(order_reports.order_fulfilment(orders, parcels)) == sorted([
        ("a", day(0), "new", day(5), 2, 2, day(1), day(7), 7, 2), ("b", day(1), "new", None, 2, 1, day(2), None, None, None),
        ("c", None, None, day(3), 1, 1, day(1), day(2), None, -1), ("d", day(2), "x", day(9), 0, 0, None, None, None, None)], key=str)


def test_backlog_of_every_day(spark):
    draw = random.Random(1)
    some = lambda: draw.choice([None, day(draw.randint(0, 12)), day(-90000)])
    parcels = [(f"s{i}", some(), some(), draw.choice([None, Decimal("1.25"), Decimal(7)])) for i in range(60)]
    links = [(f"s{i}", w) for i in range(62) for w in draw.choice([["north"], ["north", "south"], [], ["east"]])]
    wanted = []
    for w in ("north", "south", "east"):
        own = [p for p in parcels if p[1] and (p[0], w) in links]
        for d in {x for p in own for x in p[1:3] if x}:
            waiting = [p for p in own if p[1] <= d and (p[2] is None or p[2] > d)]
            wanted.append((w, d, sum(p[1] == d for p in own), sum(p[2] == d for p in own), len(waiting),
                           Decimal(sum(p[3] or 0 for p in waiting)).quantize(Decimal("0.01"))))
    found = order_reports.warehouse_backlog(
        spark.createDataFrame(parcels, "hub_shipment_bk string, created_date date, dispatched_date date, volume_cubic_cm decimal(18,2)"),
        spark.createDataFrame(links, "hub_shipment_bk string, hub_warehouse_bk string"))
    assert rows(found) == sorted(wanted, key=str)


def test_products_bought_together(spark):
    draw = random.Random(2)
    skus = [f"p{i}" for i in range(16)] + ["Ä", "a"]
    items = [(f"o{draw.randint(0, 40)}", draw.choice(skus)) for _ in range(200)] + [("all", s) for s in skus] + [("alone", "single"), (None, "p1"), ("o1", None)]
    baskets = defaultdict(set)
    for order, sku in items:
        if order and sku:
            baskets[order].add(sku)
    total = Counter(s for b in baskets.values() for s in b)
    wanted = []
    for sku in total:
        partners = Counter(o for b in baskets.values() if sku in b for o in b if o != sku)
        for rank, (other, n) in enumerate(sorted(partners.items(), key=lambda x: (-x[1], x[0]))[:10], 1):
            wanted.append((sku, rank, other, n, total[sku], (Decimal(100 * n) / total[sku]).quantize(Decimal("0.01"), ROUND_HALF_UP)))
    assert rows(order_reports.bought_together(spark.createDataFrame(items, "lnk_order_product_bk string, product_sku string"))) == sorted(wanted, key=str)


def test_reconciliation_names_each_difference(spark):
    mart = spark.createDataFrame(
        [(day(0), "same", Decimal(3), Decimal(9)), (day(0), "more", Decimal(3), Decimal(9)), (day(1), "gone", Decimal(1), None), (day(2), "empty", None, None)],
        "purchase_date date, product_id string, purchase_qty decimal(18,2), total_purchase_amount decimal(18,2)")
    orders = spark.createDataFrame([("a", day(0)), ("b", day(0)), ("b", day(0)), ("c", None), ("d", day(2))], "order_external_id string, order_date date")
    items = spark.createDataFrame(
        [("a", "same", 3, Decimal(9)), ("b", "more", 2, Decimal(5)), ("a", "new", None, Decimal(1)), ("c", "same", 1, Decimal(1)), ("a", None, 1, Decimal(1)),
         ("d", "empty", None, None), ("unknown", "same", 1, Decimal(1))], "order_external_id string, product_sku string, quantity int, total_price decimal(18,2)")
    assert rows(order_reports.reconcile_purchases(mart, orders, items)) == sorted([
        (day(0), "more", "different", Decimal(3), Decimal(9), Decimal(4), Decimal(10)),
        (day(0), "new", "only_in_source", None, None, None, Decimal(1)), (day(1), "gone", "only_in_mart", Decimal(1), None, None, None)], key=str)


def test_drift_of_fields_and_types(spark):
    values = ['{"order_id": 1, "status": "x", "extra": {"a": 1, "a": 2}, "subtotal": null}', '{"order_id": "1", "status": true, "Status": [1], "status": 1.5}',
              '{"order_id": 123456789012345678901234567890, "__op": "c"}', "{}", "[1]", '{"order_id": 1', '{"order_id": 1}]', "", None]
    at = lambda i: dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)
    log = [(ORDERS.topic, 0, i, v, at(i)) for i, v in enumerate(values)]
    log += [log[0], ("elsewhere", 0, 1, '{"a": 1}', at(0))]
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    declared, seen = {*[c.name for c in ORDERS.columns], *META_FIELDS}, defaultdict(list)
    for i in range(4):
        row = json.loads(values[i])
        for name in declared | set(row):
            seen[name, kinds[type(row[name])] if name in row else "missing"].append(at(i))
    wanted = [("orders", name, kind, name in declared, len(t), min(t), max(t)) for (name, kind), t in seen.items()]
    found = schema_drift(spark.createDataFrame(log, "topic string, partition int, offset long, value string, ingested_at timestamp_ntz"))
    assert rows(found) == sorted(wanted, key=str)
