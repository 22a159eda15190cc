"""A tiny data folder: extracts and a change log written by the tests.

All names, keys and records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from vaultkit.model import EXTRACT_TABLES

U1 = "11111111-1111-1111-1111-111111111111"
U2 = "22222222-2222-2222-2222-222222222222"


def _extract(table, rows):
    cols = ["line_no"] + [c.name for c in table.columns]
    data = {c: [r.get(c) for r in rows] for c in cols}
    types = [pa.field("line_no", pa.int64())] + [pa.field(c, pa.string()) for c in cols[1:]]
    return pa.table(data, schema=pa.schema(types))


def user_record(uid, ext, status, op="u", ts_ms=1728000000000, extra=None):
    body = {"user_id": uid, "user_external_id": ext, "email": f"u{uid}@example.test",
            "first_name": "Ann", "last_name": None, "phone": None, "date_of_birth": 3650,
            "registration_date": "2020-01-01", "status": status, "effective_from": None,
            "effective_to": None, "is_current": True, "created_at": 1577836800000000,
            "updated_at": None, "created_by": "t", "updated_by": "t", "__op": op,
            "__source_ts_ms": ts_ms, "__deleted": "false"}
    if op is None:
        body.pop("__op")
    body.update(extra or {})
    return json.dumps(body)


def change_log():
    """Users topic: statuses A, A, B, A for U1, junk, a delete with its tombstone, a copy."""
    t = "user_service.public.users"
    base = dt.datetime(2024, 10, 2)
    recs = [
        (t, 0, 10, user_record(1, U1, "A", ts_ms=1728000000000)),
        (t, 0, 20, user_record(1, U1, "A", ts_ms=1728000100000)),
        (t, 0, 30, "{\"user_id\": 1, \"user_ext"),
        (t, 0, 40, user_record(1, U1, "B", op=None, ts_ms=1728000200000)),
        (t, 0, 50, user_record(1, U1, "A", ts_ms=1728000050000)),
        (t, 1, 10, user_record(2, U2, "active", op="c", ts_ms=1728000000000)),
        (t, 1, 20, user_record(2, U2, "active", op="d", ts_ms=1728000300000)),
        (t, 1, 21, None),
        (t, 1, 30, user_record(2, U2, "closed", ts_ms=1728000400000, extra={"surprise": 1})),
        (t, 1, 30, user_record(2, U2, "closed", ts_ms=1728000400000, extra={"surprise": 1})),
        ("__heartbeat.user_service", 0, 1, "{\"ts_ms\": 1}"),
    ]
    rows = []
    for i, (topic, part, off, value) in enumerate(recs):
        rows.append({"topic": topic, "partition": part, "offset": off, "msg_key": "{}",
                     "value": value, "ingested_at": base + dt.timedelta(hours=off)})
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
        ("msg_key", pa.string()), ("value", pa.string()), ("ingested_at", pa.timestamp("us"))]))


def write_minidata(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    users = [{"line_no": 1, "user_id": "1", "user_external_id": U1.upper(), "email": "a@x.test",
              "status": "S"},
             {"line_no": 2, "user_id": "2", "user_external_id": U2, "email": "b@x.test",
              "status": "active", "date_of_birth": "2024-02-30"},
             {"line_no": 3, "user_id": "3", "user_external_id": U2, "email": "c@x.test",
              "status": "active"},
             {"line_no": 4, "user_id": "4", "user_external_id": "", "email": "d@x.test"}]
    for t in EXTRACT_TABLES:
        pq.write_table(_extract(t, users if t.name == "users" else []),
                       f"{folder}/{t.extract_name}.parquet")
    pq.write_table(change_log(), f"{folder}/cdc_messages.parquet")
    return folder
