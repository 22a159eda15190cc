"""The decoded log, the vault and the purchase mart at sf0.01 against a row-by-row Python version."""

import os
import tempfile

import pytest

import bruteforce as bf
from vaultkit.model import EXTRACT_TABLES, HUBS, LINKS, SATELLITES
from vaultkit.operators import changes as ch
from vaultkit.operators import marts
from vaultkit.plans import refresh
from vaultkit.plans.warehouse import Warehouse


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def built(spark, sf_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vk-bf-"))
    wh.build(sf_dir)
    snapshot = {t.name: [r.asDict() for r in wh.source_rows(t).collect()] for t in EXTRACT_TABLES}
    decoded, rejected = bf.decode_log(os.path.join(sf_dir, "cdc_messages.parquet"))
    return wh, decoded, rejected, bf.vault(snapshot, decoded)


def test_decoded_log(built):
    wh, decoded, rejected, _ = built
    staged = wh.staged_changes()
    got = sorted((r["topic"], r["partition"], r["offset"], r["op"], r["source_ts"], r["row_id"],
                  r["business_key"], r["deleted"]) for r in ch.change_events(staged).collect())
    exp = []
    for d in decoded:
        t = bf.TABLES_BY_NAME[d["_table"]]
        exp.append((d["_topic"], d["_partition"], d["_offset"], d["_op"], d["_source_ts"],
                    d[t.serial], d[t.change_key] if t.change_key else None, d["_deleted"]))
    assert got == sorted(exp)
    q = sorted((r["topic"], r["partition"], r["offset"], r["reason"])
               for r in ch.quarantined(staged).collect())
    assert q == sorted(rejected)


@pytest.mark.parametrize("name", [h.name for h in HUBS])
def test_hubs(built, name):
    wh, _, _, ref = built
    spec = next(h for h in HUBS if h.name == name)
    got = sorted((r[spec.key], r["load_dts"]) for r in wh.vault_table(name).collect())
    assert got == ref[name]


@pytest.mark.parametrize("name", [lk.name for lk in LINKS])
def test_links(built, name):
    wh, _, _, ref = built
    spec = next(lk for lk in LINKS if lk.name == name)
    cols = [c for c, _ in spec.keys]
    got = sorted((*[r[c] for c in cols], r["load_dts"]) for r in wh.vault_table(name).collect())
    assert got == ref[name]


@pytest.mark.parametrize("name", [s.name for s in SATELLITES])
def test_satellites(built, name):
    wh, _, _, ref = built
    s = next(x for x in SATELLITES if x.name == name)
    got = []
    for r in wh.vault_table(name).collect():
        got.append((r[s.parent_column], r[s.version_key] if s.version_key else None, r["seq"],
                    tuple(r[a] for a in s.attributes), r["load_dts"], r["load_end_dts"],
                    r["is_current"], r["hash_diff"]))
    assert sorted(got, key=_key) == ref[name]


def test_purchase_mart(built):
    wh, _, _, ref = built
    got = sorted((tuple(r) for r in refresh.purchase_rows(wh).select(*marts.PURCHASE_COLUMNS).collect()),
                 key=_key)
    assert got == bf.purchases(ref)


def test_delivery_mart(built):
    wh, _, _, ref = built
    got = sorted((tuple(r) for r in refresh.delivery_rows(wh).select(*marts.DELIVERY_COLUMNS).collect()),
                 key=_key)
    assert got == bf.delivery(ref)


@pytest.fixture(scope="module")
def snapshot(built):
    wh = built[0]
    return {t.name: [r.asDict() for r in wh.source_rows(t).collect()] for t in EXTRACT_TABLES}


def test_foreign_keys(built, snapshot):
    from vaultkit.operators import integrity
    wh, decoded, _, _ = built
    rows = {t.name: wh.source_rows(t) for t in EXTRACT_TABLES}
    got = sorted((tuple(r) for r in integrity.check_foreign_keys(rows, wh.staged_changes()).collect()),
                 key=_key)
    assert got == bf.foreign_key_rows(snapshot, decoded)


def test_mirror_orders(built, snapshot):
    from vaultkit.operators.mirror import mirror_table
    wh, decoded, _, _ = built
    t = bf.TABLES_BY_NAME["orders"]
    got = sorted((tuple(r) for r in mirror_table(wh.source_rows(t), ch.table_changes(
        wh.staged_changes(), t), t).collect()), key=_key)
    assert got == bf.mirror(snapshot["orders"], decoded)


DASHBOARDS = ("purchases_by_month", "top_products", "top_suppliers", "category_share",
              "avg_price_by_category", "orders_by_warehouse_day", "processing_time_trend",
              "delayed_share", "volume_by_warehouse", "processing_time_by_day", "top_customer_days")


@pytest.fixture(scope="module")
def dashboard_ref(built):
    _, _, _, ref = built
    return bf.dashboards(bf.purchases(ref), bf.delivery(ref))


@pytest.mark.parametrize("name", DASHBOARDS)
def test_dashboards(spark, built, dashboard_ref, name):
    from vaultkit.operators import dashboards
    wh = built[0]
    src = refresh.purchase_rows(wh) if name in DASHBOARDS[:5] else refresh.delivery_rows(wh)
    got = sorted((tuple(r) for r in getattr(dashboards, name)(src).collect()), key=_key)
    assert got == dashboard_ref[name]


def test_cascades(built, snapshot):
    from vaultkit.operators import integrity
    wh, decoded, _, _ = built
    rows = {t.name: wh.source_rows(t) for t in EXTRACT_TABLES}
    staged = wh.staged_changes()
    casc, restrict, upd = bf.cascades(snapshot, decoded)
    assert sorted((tuple(r) for r in integrity.delete_cascade(rows, staged).collect()), key=_key) == casc
    assert sorted((tuple(r) for r in integrity.delete_restrict(rows, staged).collect()), key=_key) == restrict
    assert sorted((tuple(r) for r in integrity.update_cascade(rows, staged).collect()), key=_key) == upd
