"""Questions to the history against row-by-row versions, on made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultkit.model import HUBS
from vaultkit.operators import changes as ch
from vaultkit.operators import lookback

T0 = dt.datetime(2024, 10, 1)
after = lambda hours: T0 + dt.timedelta(hours=hours)


def test_prices_at_the_time_of_sale(spark):
    draw = random.Random(4)
    starts = {sku: sorted(draw.choices(range(300), k=n)) for sku, n in {"hot": 80, "a": 3, "b": 1}.items()}
    prices, n = [], 0
    for sku, at in starts.items():
        for i, h in enumerate(at):
            n += 1
            prices.append((sku, after(h), after(at[i + 1]) if i + 1 < len(at) else None, Decimal(n), draw.choice([None, Decimal(n), Decimal("2.50")])))
    items = [(i, draw.choice(["hot", "hot", "a", "b", "unknown", None]), draw.choice([1, 2, None]), Decimal(draw.randint(1, 900)) / 10, after(draw.randint(0, 320)), 1)
             for i in range(200)]
    items += [(i, "old", 9, Decimal(1), after(0), 0) for i in range(0, 200, 3)]     # earlier versions of some items
    wanted = {}
    for i, sku, quantity, total, at, current in items:
        if not current or sku is None:
            continue
        sold = min(x[4] for x in items if x[0] == i)
        valid = [p[4] for p in prices if p[0] == sku and p[1] <= sold and (p[2] is None or p[2] > sold)]
        row = wanted.setdefault(sku, [0, 0, None, None])
        row[0] += 1
        if valid and None not in (valid[0], quantity):
            row[1:] = row[1] + 1, (row[2] or 0) + total, (row[3] or 0) + quantity * valid[0]
    found = lookback.sales_vs_list_price(
        spark.createDataFrame(items, "order_item_id long, product_sku string, quantity int, total_price decimal(18,2), load_dts timestamp_ntz, is_current int"),
        spark.createDataFrame(prices, "hub_product_bk string, load_dts timestamp_ntz, load_end_dts timestamp_ntz, ev_ord decimal(38,0), price decimal(18,2)")).collect()
    assert {r[0]: list(r[1:5]) for r in found} == wanted
    for r in found:
        exact = (r["paid_amount"] - r["list_amount"]) * 100 / r["list_amount"] if r["list_amount"] else None
        assert r["deviation_pct"] is None if exact is None else abs(r["deviation_pct"] - exact) <= Decimal("0.005")


def test_keys_gone_are_told_apart(spark):
    hub = next(h for h in HUBS if h.name == "hub_product")
    events = [(1, "kept", "r", False), (2, "old name", "r", False), (3, "deleted", "r", False), (4, "taken over", "r", False), (5, "flagged", "r", False),
              (2, "new name", "u", False), (3, "deleted", "d", True), (4, "taken over", "d", None), (6, "taken over", "c", False), (5, "flagged", "u", True)]
    events = spark.createDataFrame([(*e, Decimal(i)) for i, e in enumerate(events)], "product_id long, product_sku string, op string, deleted boolean, ev_ord decimal(38,0)")
    keys = events.select("product_sku").distinct()
    sat = keys.select(F.col("product_sku").alias("hub_product_bk"), F.lit(1).alias("is_current"), F.lit(T0).cast("timestamp_ntz").alias("load_dts"))
    found = lookback.keys_gone_at_source(keys, events, sat, hub).collect()
    assert sorted(tuple(r) for r in found) == [("hub_product", "deleted", "deleted", T0), ("hub_product", "flagged", "deleted", T0), ("hub_product", "old name", "renamed", T0)]


def test_status_changes_take_their_true_place(spark):
    schema = "history_id long, partition int, offset long, op string, shipment_external_id string, order_external_id string, old_status string, new_status string, location_code string, changed_at timestamp_ntz"
    row = lambda i, part, off, op, key, status, at: (i, part, off, op, key, key, None, status, "L", at)
    changes = spark.createDataFrame([
        row(1, 1, 5, "c", "s", "created", after(0)), row(2, 0, 9, "c", "s", "sent", after(5)), row(3, 2, 1, "c", "s", "packed", after(1)),
        row(4, 0, 1, "c", "s", "lost", None), row(5, 0, 2, "d", "s", "gone", after(2)), row(6, 0, 3, "c", None, "x", after(2)), row(None, 0, 4, "c", "s", "x", after(2)),
        row(7, 0, 5, "c", "t", "wrong", after(1)), row(7, 0, 6, "u", "t", "created", after(30)), row(8, 0, 7, "c", "t", "created", after(40))], schema)
    found = lookback.shipment_status_timeline(changes).orderBy("shipment_external_id", "position").collect()
    assert [(r["history_id"], r["position"], r["minutes_in_status"]) for r in found] == [
        (1, 1, 60), (3, 2, 240), (2, 3, None), (4, 4, None), (7, 1, 600), (8, 2, None)]
    funnel = lookback.order_status_funnel(changes).collect()
    assert sorted(tuple(r) for r in funnel) == sorted([(T0.date(), "created", 1), (T0.date(), "sent", 1), (T0.date(), "packed", 1), (after(30).date(), "created", 1)])


@pytest.fixture
def decoded(spark):
    def decode(values, envelopes=False):
        log = spark.createDataFrame([("order_service.public.products", 0, i, None, v) for i, v in enumerate(values)],
                                    "topic string, partition int, offset long, msg_key string, value string").withColumn("ingested_at", F.lit(T0).cast("timestamp_ntz"))
        return ch.decode_records(ch.unwrap_envelopes(log) if envelopes else log).orderBy("offset").collect()
    return decode


def test_long_numbers_and_envelopes_decode_exactly(decoded):
    row = '{"product_id": 7, "product_sku": "a \\"b\\"", "price": 1234567890123456.78}'
    values = [row, f'{{"before": null, "after": {row}, "op": "u", "source": {{"ts_ms": 5000}}}}', f'{{"before": {row}, "after": null}}',
              f'{{"before": {row}, "op": "d", "source": {{"ts_ms": null}}}}', '{"after": {"product_id": 7', '{"before": null, "after": {}}']
    assert [r["price"] for r in decoded(values[:1])] == [Decimal("1234567890123456.78")]
    found = [(r["reason"], r["price"], r["business_key"], r["op"], r["deleted"]) for r in decoded(values, envelopes=True)]
    good = (None, Decimal("1234567890123456.78"), 'a "b"')
    assert found == [(*good, "r", None), (*good, "u", False), (*good, "r", True), (*good, "d", True),
                     ("not_json", None, None, "r", None), (None, None, None, "r", False)]
