"""Brute-force reference: the change log and the vault computed row by row in plain Python.

Slow and simple on purpose: every rule is written out directly from the job's
definition, so the Spark plans can be compared against it on small data.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import hashlib
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from vaultkit.model import (EXTRACT_TIME, HUBS, LINKS, SATELLITES, SOURCE_TOPICS, TABLES_BY_NAME)

INT_RE = re.compile(r"[+-]?[0-9]+")
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
NUM_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
EPOCH = dt.datetime(1970, 1, 1)
SNAP_TS = dt.datetime.fromisoformat(EXTRACT_TIME)
BAD = object()
CENT = Decimal("0.01")


def _json_text(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode_value(v, kind):
    """The typed value of one JSON field, or BAD."""
    if v is None:
        return None
    if kind in ("serial", "int"):
        if isinstance(v, bool) or not isinstance(v, (int, str)):
            return BAD
        s = str(v)
        if not INT_RE.fullmatch(s):
            return BAD
        n = int(s)
        limit = 2 ** 63 if kind == "serial" else 2 ** 31
        return n if -limit <= n < limit else BAD
    if kind in ("dec", "coord"):
        places = CENT if kind == "dec" else Decimal("0.00000001")
        if isinstance(v, dict):
            scale, b64 = v.get("scale"), v.get("value")
            if isinstance(scale, bool) or not isinstance(scale, int) or not isinstance(b64, str) or not b64:
                return BAD
            try:
                raw = base64.b64decode(b64, validate=True)
            except (binascii.Error, ValueError):
                return BAD
            if len(raw) > 8 or len(raw) == 0:
                return BAD
            d = Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-scale)
        elif isinstance(v, bool):
            return BAD
        elif isinstance(v, (int, float, str)):
            s = v if isinstance(v, str) else json.dumps(v)
            if not NUM_RE.fullmatch(s):
                return BAD
            d = Decimal(s)
        else:
            return BAD
        q = d.quantize(places, rounding=ROUND_HALF_UP)
        digits = 16 if kind == "dec" else 3
        return q if abs(q) < Decimal(10) ** digits else BAD
    if kind == "date":
        if isinstance(v, bool):
            return BAD
        if isinstance(v, int):
            return dt.date(1970, 1, 1) + dt.timedelta(days=v)
        if isinstance(v, str) and INT_RE.fullmatch(v):
            return dt.date(1970, 1, 1) + dt.timedelta(days=int(v))
        if isinstance(v, str) and DATE_RE.fullmatch(v):
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return BAD
        return BAD
    if kind == "ts":
        if isinstance(v, bool):
            return BAD
        if isinstance(v, int) or (isinstance(v, str) and INT_RE.fullmatch(v)):
            return EPOCH + dt.timedelta(microseconds=int(v))
        if isinstance(v, str) and TS_RE.fullmatch(v):
            try:
                return dt.datetime.fromisoformat(v)
            except ValueError:
                return BAD
        return BAD
    if kind == "bool":
        if isinstance(v, bool):
            return v
        s = v if isinstance(v, str) else _json_text(v)
        low = s.lower()
        if low in ("true", "t", "yes", "y", "1"):
            return True
        if low in ("false", "f", "no", "n", "0"):
            return False
        return BAD
    return v if isinstance(v, str) else _json_text(v)


def decode_log(path: str):
    """(decoded records, quarantined (topic, partition, offset, reason)) of a change-log file."""
    rows = pq.read_table(path).to_pylist()
    seen, decoded, rejected = set(), [], []
    for r in rows:
        if r["topic"] not in SOURCE_TOPICS or r["value"] is None:
            continue
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        table = TABLES_BY_NAME[r["topic"].split(".")[-1]]
        try:
            obj = json.loads(r["value"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            rejected.append((*k, "not_json"))
            continue
        typed = {c.name: decode_value(obj.get(c.name), c.kind) for c in table.columns}
        if any(v is BAD for v in typed.values()):
            rejected.append((*k, "bad_value"))
            continue
        ms = obj.get("__source_ts_ms")
        src = EPOCH + dt.timedelta(milliseconds=int(ms)) if isinstance(ms, int) else None
        deleted = None if obj.get("__deleted") is None else obj.get("__deleted") == "true"
        decoded.append(dict(typed, _table=table.name, _topic=r["topic"], _partition=r["partition"],
                            _offset=r["offset"], _op=obj.get("__op") or "r", _source_ts=src,
                            _deleted=deleted))
    return decoded, rejected


def events_for(table: str, snapshot_rows, decoded):
    """Snapshot rows by line number, then the table's non-delete records by (partition, offset)."""
    snap = sorted(snapshot_rows, key=lambda r: r["line_no"])
    out = [dict(r, _ord=(0, 0, r["line_no"]), _source_ts=SNAP_TS, _seq=-1) for r in snap]
    recs = sorted((d for d in decoded if d["_table"] == table and d["_op"] != "d"),
                  key=lambda d: (d["_partition"], d["_offset"]))
    out += [dict(d, _ord=(1, d["_partition"], d["_offset"]), _seq=d["_offset"]) for d in recs]
    return out


def _render(v):
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return "\\None" if v == "None" else re.sub(r"([\\|])", r"\\\1", v)
    if isinstance(v, Decimal):
        return str(v.quantize(CENT))
    return str(v)


def hub(events, key):
    first = {}
    for e in events:
        k = e.get(key)
        if k is not None and k not in first:
            first[k] = e["_source_ts"]
    return sorted(first.items())


def link(events, pairs):
    first = {}
    for e in events:
        vals = tuple(e.get(src) for _, src in pairs)
        if all(v is not None and v != "" for v in vals) and vals not in first:
            first[vals] = e["_source_ts"]
    return sorted((*k, v) for k, v in first.items())


def satellite(events, spec):
    """(key..., seq, attributes..., load_dts, load_end_dts, is_current, hash_diff) per version."""
    key_col = spec.version_key or spec.parent_source
    by_key = defaultdict(list)
    for e in events:
        if e.get(key_col) is not None and e.get(spec.parent_source) is not None:
            by_key[e[key_col]].append(e)
    out = []
    for k, evs in by_key.items():
        versions, prev = [], None
        for e in evs:
            h = hashlib.md5("|".join(_render(e.get(a)) for a in sorted(spec.attributes)).encode()).hexdigest()
            if h != prev:
                versions.append((e, h))
            prev = h
        run, starts = None, []
        for e, _ in versions:
            ts = e["_source_ts"]
            run = ts if run is None else (run if ts is None else max(run, ts))
            starts.append(run)
        for i, (e, h) in enumerate(versions):
            last = i + 1 == len(versions)
            end = None if last else max(x for x in (starts[i], versions[i + 1][0]["_source_ts"]) if x is not None)
            out.append((e[spec.parent_source], e.get(spec.version_key) if spec.version_key else None,
                        e["_seq"], tuple(e.get(a) for a in spec.attributes), starts[i], end,
                        1 if last else 0, h))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def vault(snapshot_by_table, decoded):
    """Every hub, link and satellite, computed row by row."""
    ev = {t: events_for(t, snapshot_by_table[t], decoded) for t in snapshot_by_table}
    out = {}
    for h in HUBS:
        out[h.name] = hub(ev[h.source], h.key)
    for lk in LINKS:
        out[lk.name] = link(ev[lk.source], lk.keys)
    for s in SATELLITES:
        out[s.name] = satellite(ev[s.source], s)
    return out


def purchases(v):
    """purchase_analytics from brute-force current versions."""
    cur = lambda name: [r for r in v[name] if r[6] == 1]
    spec = {s.name: s for s in SATELLITES}
    orders = {r[0]: dict(zip(spec["sat_order_details"].attributes, r[3])) for r in cur("sat_order_details")}
    prods = {r[0]: dict(zip(spec["sat_product_details"].attributes, r[3])) for r in cur("sat_product_details")}
    hubp = {k for k, _ in v["hub_product"]}
    items = defaultdict(list)
    for r in cur("sat_order_item_details"):
        a = dict(zip(spec["sat_order_item_details"].attributes, r[3]))
        items[(r[0], a["product_sku"])].append(a)
    groups = defaultdict(list)
    for o, p, _ in v["lnk_order_product"]:
        if o not in orders or p not in hubp or p not in prods:
            continue
        d = orders[o]["order_date"]
        if d is None:
            continue
        for it in items.get((o, p), []):
            pr = prods[p]
            groups[(d, p, pr["product_name"], pr["category"], pr["brand"] or "unknown")].append(it)
    out = []
    for (d, p, name, cat, sup), its in groups.items():
        qty = [i["quantity"] for i in its if i["quantity"] is not None]
        amt = [i["total_price"] for i in its if i["total_price"] is not None]
        prices = [i["unit_price"] for i in its if i["unit_price"] is not None]
        avg = (sum(prices) / len(prices)).quantize(CENT, rounding=ROUND_HALF_UP) if prices else None
        out.append((d, p, sup, name, cat, sup, Decimal(sum(qty)).quantize(CENT) if qty else None,
                    sum(amt).quantize(CENT) if amt else None, avg))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _half_up(num, den):
    if den in (None, 0) or num is None:
        return None
    return (Decimal(num) / Decimal(den)).quantize(CENT, rounding=ROUND_HALF_UP)


def delivery(v):
    """warehouse_delivery from brute-force current versions."""
    spec = {s.name: s for s in SATELLITES}
    cur = lambda name: {r[0]: dict(zip(spec[name].attributes, r[3])) for r in v[name] if r[6] == 1}
    ships, whs, orders = cur("sat_shipment_details"), cur("sat_warehouse_details"), cur("sat_order_details")
    hubw = {k for k, _ in v["hub_warehouse"]}
    groups = defaultdict(list)
    for s_key, w_key, _ in v["lnk_shipment_warehouse"]:
        s = ships.get(s_key)
        if s is None or s["dispatched_date"] is None or w_key not in hubw:
            continue
        name = whs.get(w_key, {}).get("warehouse_name")
        groups[(s["dispatched_date"], w_key, name)].append((s, orders.get(s["order_external_id"])))
    out = []
    for (d, w, name), rows in groups.items():
        order_keys = {s["order_external_id"] for s, _ in rows if s["order_external_id"] is not None}
        users = {o["user_external_id"] for _, o in rows if o and o["user_external_id"] is not None}
        vols = [s["volume_cubic_cm"] for s, _ in rows if s["volume_cubic_cm"] is not None]
        late = sum(1 for s, _ in rows if s["actual_delivery_date"] and s["estimated_delivery_date"]
                   and s["actual_delivery_date"] > s["estimated_delivery_date"])
        mins = [(d - o["order_date"]).days * 1440 for _, o in rows if o and o["order_date"] is not None]
        avg = _half_up(sum(mins), len(mins)) if mins else None
        if avg is not None and sum(mins) < 0:
            avg = -_half_up(-sum(mins), len(mins))
        out.append((d, w, name, len(order_keys), sum(vols) if vols else None, late, len(users), avg))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def foreign_key_rows(snapshot_by_table, decoded):
    """(fk_name, child_row_id, missing_key) for references that match no parent key."""
    from vaultkit.model import FOREIGN_KEYS
    live = [d for d in decoded if d["_op"] != "d"]
    out = set()
    for fk in FOREIGN_KEYS:
        pt = TABLES_BY_NAME[fk.parent]
        parents = {r[pt.business_key] for r in snapshot_by_table.get(fk.parent, [])}
        parents |= {d[pt.business_key] for d in live if d["_table"] == fk.parent}
        ct = TABLES_BY_NAME[fk.child]
        kids = [(r[ct.serial], r[fk.child_column]) for r in snapshot_by_table.get(fk.child, [])]
        kids += [(d[ct.serial], d[fk.child_column]) for d in live if d["_table"] == fk.child]
        for rid, key in kids:
            if key is not None and key not in parents:
                out.add((fk.name, rid, key))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def mirror(snapshot_rows, decoded, table="orders"):
    t = TABLES_BY_NAME[table]
    state = {r[t.serial]: (r, "r") for r in sorted(snapshot_rows, key=lambda r: r["line_no"])}
    for d in sorted((d for d in decoded if d["_table"] == table),
                    key=lambda d: (d["_partition"], d["_offset"])):
        if d[t.serial] is None:
            continue
        state[d[t.serial]] = (d, d["_op"])
    return sorted((tuple(r[c.name] for c in t.columns) for r, op in state.values() if op != "d"),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _signed_half_up(num, den):
    if den in (None, 0) or num is None:
        return None
    q = _half_up(abs(Decimal(num)), abs(Decimal(den)))
    return q if (Decimal(num) >= 0) == (Decimal(den) > 0) else -q


def dashboards(purchases_rows, delivery_rows):
    """The eleven dashboard results from mart rows, as {name: sorted rows}."""
    P = [dict(zip(("purchase_date", "product_id", "supplier_id", "product_name", "category",
                   "supplier_name", "purchase_qty", "total_purchase_amount", "avg_unit_price"), r))
         for r in purchases_rows]
    D = [dict(zip(("shipment_date", "warehouse_id", "warehouse_name", "order_count",
                   "total_shipment_qty", "delayed_orders_count", "unique_customers_count",
                   "avg_processing_time_min"), r)) for r in delivery_rows]

    def sums(rows, key, *cols):
        g = defaultdict(lambda: [None] * len(cols))
        for r in rows:
            acc = g[key(r)]
            for i, c in enumerate(cols):
                if r[c] is not None:
                    acc[i] = r[c] if acc[i] is None else acc[i] + r[c]
        return g

    out = {}
    m = sums(P, lambda r: r["purchase_date"].replace(day=1), "total_purchase_amount", "purchase_qty")
    out["purchases_by_month"] = [(k, *v) for k, v in m.items()]
    prod = sums(P, lambda r: r["product_id"], "total_purchase_amount", "purchase_qty")
    names = {r["product_id"]: r["product_name"] for r in P}
    ranked = sorted(prod.items(), key=lambda kv: (kv[1][0] is None, -(kv[1][0] or 0), kv[0]))[:5]
    out["top_products"] = [(i + 1, k, names[k], *v) for i, (k, v) in enumerate(ranked)]
    sup = sums(P, lambda r: r["supplier_id"], "total_purchase_amount", "purchase_qty")
    ranked = sorted(sup.items(), key=lambda kv: (kv[1][0] is None, -(kv[1][0] or 0), kv[0]))[:5]
    out["top_suppliers"] = [(i + 1, k, *v) for i, (k, v) in enumerate(ranked)]
    cat = sums(P, lambda r: r["category"], "total_purchase_amount", "purchase_qty")
    total = sum(r["total_purchase_amount"] for r in P if r["total_purchase_amount"] is not None)
    out["category_share"] = [(k, v[0], _signed_half_up(v[0] * 100, total) if v[0] is not None else None)
                             for k, v in cat.items()]
    out["avg_price_by_category"] = [(k, _signed_half_up(v[0], v[1]) if v[1] else None)
                                    for k, v in cat.items()]
    out["orders_by_warehouse_day"] = [(r["shipment_date"], r["warehouse_id"], r["warehouse_name"],
                                       r["order_count"]) for r in D]
    out["processing_time_trend"] = [(r["warehouse_id"], r["warehouse_name"], r["shipment_date"],
                                     r["avg_processing_time_min"]) for r in D]
    wh = sums(D, lambda r: r["warehouse_id"], "delayed_orders_count", "order_count", "total_shipment_qty")
    out["delayed_share"] = [(k, v[0], v[1], _signed_half_up(v[0] * 100, v[1]) if v[1] else None)
                            for k, v in wh.items()]
    out["volume_by_warehouse"] = [(k, v[2]) for k, v in wh.items()]
    timed = [r for r in D if r["avg_processing_time_min"] is not None]
    day = defaultdict(lambda: [Decimal(0), 0])
    for r in timed:
        day[r["shipment_date"]][0] += r["avg_processing_time_min"] * r["order_count"]
        day[r["shipment_date"]][1] += r["order_count"]
    out["processing_time_by_day"] = [(k, _signed_half_up(v[0], v[1])) for k, v in day.items()]
    cust = sums(D, lambda r: r["shipment_date"], "unique_customers_count")
    ranked = sorted(cust.items(), key=lambda kv: (-(kv[1][0] or 0), kv[0]))[:5]
    out["top_customer_days"] = [(i + 1, k, v[0]) for i, (k, v) in enumerate(ranked)]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return {k: sorted(v, key=key) for k, v in out.items()}


def _children(fk, snapshot_by_table, live):
    ct = TABLES_BY_NAME[fk.child]
    kids = [(r[ct.serial], r[fk.child_column]) for r in snapshot_by_table.get(fk.child, [])]
    kids += [(d[ct.serial], d[fk.child_column]) for d in live if d["_table"] == fk.child]
    return kids


def cascades(snapshot_by_table, decoded):
    """delete_cascade, delete_restrict and update_cascade rows."""
    from vaultkit.model import FOREIGN_KEYS
    live = [d for d in decoded if d["_op"] != "d"]
    dels = [d for d in decoded if d["_op"] == "d"]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    casc = {}
    for fk in [f for f in FOREIGN_KEYS if f.on_delete == "cascade"]:
        pk = TABLES_BY_NAME[fk.parent].business_key
        gone = {d[pk] for d in dels if d["_table"] == fk.parent and d[pk] is not None}
        for rid, k in _children(fk, snapshot_by_table, live):
            if k in gone:
                prev = casc.get((fk.child, rid))
                casc[(fk.child, rid)] = k if prev is None else min(prev, k)
    restrict = {}
    for fk in [f for f in FOREIGN_KEYS if f.on_delete == "restrict"]:
        pt = TABLES_BY_NAME[fk.parent]
        used = {k for _, k in _children(fk, snapshot_by_table, live) if k is not None}
        for d in dels:
            if d["_table"] == fk.parent:
                k = d[pt.business_key]
                prev = restrict.get((fk.parent, d[pt.serial]))
                blocked = k in used
                restrict[(fk.parent, d[pt.serial])] = (
                    (k, blocked) if prev is None else
                    (max(x for x in (prev[0], k) if x is not None) if (prev[0], k) != (None, None) else None,
                     prev[1] or blocked))
    renames = {}
    for fk in FOREIGN_KEYS:
        if fk.parent in renames:
            continue
        pt = TABLES_BY_NAME[fk.parent]
        evs = [(0, 0, r["line_no"], r[pt.serial], r[pt.business_key]) for r in snapshot_by_table[fk.parent]]
        evs += [(1, d["_partition"], d["_offset"], d[pt.serial], d[pt.business_key])
                for d in live if d["_table"] == fk.parent]
        last, seen = {}, defaultdict(set)
        for e in sorted(evs, key=lambda e: e[:3]):
            if e[3] is None:
                continue
            last[e[3]] = e[4]
            if e[4] is not None:
                seen[e[3]].add(e[4])
        mapping = defaultdict(set)
        for rid, keys in seen.items():
            for old in keys:
                if last[rid] is not None and old != last[rid]:
                    mapping[old].add(last[rid])
        renames[fk.parent] = mapping
    upd = {}
    for fk in FOREIGN_KEYS:
        for rid, k in set(_children(fk, snapshot_by_table, live)):
            if k is not None and k in renames[fk.parent]:
                upd[(fk.name, rid, k)] = min(renames[fk.parent][k])
    return (sorted(((t, r, k) for (t, r), k in casc.items()), key=key),
            sorted(((t, r, k, b) for (t, r), (k, b) in restrict.items()), key=key),
            sorted(((f, r, o, n) for (f, r, o), n in upd.items()), key=key))
