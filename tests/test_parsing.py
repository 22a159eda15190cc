import base64
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vaultkit.functions.parsing import parse_extract_value, parse_wire_value
from vaultkit.model import Column


def _wire(spark, kind, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    v, e = parse_wire_value(F.col("raw"), Column("x", kind))
    return [(r[0], r[1]) for r in df.select(v, e).collect()]


def _extract(spark, col, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    v, e = parse_extract_value(F.col("raw"), col)
    return [(r[0], r[1]) for r in df.select(v, e).collect()]


def test_wire_decimals(spark):
    b1500 = base64.b64encode((1500).to_bytes(2, "big", signed=True)).decode()
    vals = ['{"scale":2,"value":"B88="}', '{"scale":2,"value":"+DE="}', '{"scale":2,"value":"AA=="}',
            '{"scale":2,"value":"AIA="}', '{"scale":0,"value":"%s"}' % b1500, "1500.5", "42",
            '{"scale":2,"value":"@@"}', "N/A", None]
    got = _wire(spark, "dec", vals)
    assert [g[0] for g in got] == [Decimal("19.99"), Decimal("-19.99"), Decimal("0.00"),
                                   Decimal("1.28"), Decimal("1500.00"), Decimal("1500.50"),
                                   Decimal("42.00"), None, None, None]
    assert [g[1] for g in got] == [None] * 7 + ["bad_value", "bad_value", None]


def test_wire_decimals_of_any_width(spark):
    numbers = [s * n for s in (1, -1) for n in (1, 127, 128, 255, 32768, 2 ** 39, 2 ** 47 - 1, 2 ** 47, 2 ** 50)] + [-2 ** 47 - 1]
    wire = lambda n, size: '{"scale":2,"value":"%s"}' % base64.b64encode(n.to_bytes(size, "big", signed=True)).decode()
    sizes = lambda n: [s for s in range(1, 17) if -(1 << 8 * s - 1) <= n < 1 << 8 * s - 1]
    cases = [(n, wire(n, s)) for n in numbers for s in sizes(n)]
    assert [g[0] for g in _wire(spark, "dec", [w for _, w in cases])] == [Decimal(n).scaleb(-2) for n, _ in cases]
    assert _wire(spark, "dec", ['{"scale":2,"value":"%s"}' % base64.b64encode(bytes(17)).decode()]) == [(None, "bad_value")]


def test_wire_dates_and_times(spark):
    got = _wire(spark, "date", ["19723", "2024-01-01", "2024-02-30", None])
    assert got == [(dt.date(2024, 1, 1), None), (dt.date(2024, 1, 1), None), (None, "bad_value"),
                   (None, None)]
    ts = _wire(spark, "ts", ["1727747396528227"])
    assert ts == [(dt.datetime(2024, 10, 1, 1, 49, 56, 528227), None)]


def test_extract_rules(spark):
    b = _extract(spark, Column("b", "bool"), ["True", "no", "Y", "0", "maybe", ""])
    assert b == [(True, None), (False, None), (True, None), (False, None), (None, "bad_type"),
                 (None, None)]
    u = _extract(spark, Column("u", "uuid"), ["ABCDEF01-2345-6789-ABCD-EF0123456789", "not-a-uuid"])
    assert u == [("abcdef01-2345-6789-abcd-ef0123456789", None), (None, "bad_type")]
    d = _extract(spark, Column("d", "dec"), ["1500", "1500.5", "1500.505", "-3.25", " 1"])
    assert [x[1] for x in d] == [None, None, "bad_type", None, "bad_type"]
    t = _extract(spark, Column("t", "text", 3), ["abc", "abcd", " ab"])
    assert t == [("abc", None), ("abcd", "too_long"), (" ab", None)]
    ts = _extract(spark, Column("ts", "ts"), ["2024-06-05 02:53:47.211711", "2024-06-05 02:53:47",
                                            "2024-06-05"])
    assert [x[1] for x in ts] == [None, None, "bad_type"]


def test_envelopes_unwrap_to_flat_records(spark):
    import json
    from vaultkit.operators.changes import unwrap_envelopes
    # made-up envelopes: a create, a delete (before-image kept) and an already flat record
    env = [json.dumps({"before": None, "after": {"order_id": 1, "order_external_id": "O1"}, "op": "c",
                       "source": {"ts_ms": 1704067200000}}),
           json.dumps({"before": {"order_id": 1, "order_external_id": "O1"}, "after": None, "op": "d",
                       "source": {"ts_ms": 1704067300000}}),
           json.dumps({"order_id": 2, "__op": "u", "__source_ts_ms": 5, "__deleted": "false"})]
    df = spark.createDataFrame([(v,) for v in env], "value string")
    got = [json.loads(r[0]) for r in unwrap_envelopes(df).collect()]
    assert got[0] == {"order_id": 1, "order_external_id": "O1", "__op": "c",
                      "__source_ts_ms": 1704067200000, "__deleted": "false"}
    assert got[1]["__op"] == "d" and got[1]["__deleted"] == "true" and got[1]["order_id"] == 1
    assert got[2] == json.loads(env[2])


def test_wire_decimals_of_up_to_sixteen_bytes(spark):
    wire = lambda n, size, scale: '{"scale": %d, "value": "%s"}' % (scale, base64.b64encode(n.to_bytes(size, "big", signed=True)).decode())
    got = _wire(spark, "dec", [wire(150 * 10**18, 9, 18), wire(1999, 9, 2), wire(-1999, 16, 2), wire(-(150 * 10**18), 9, 18)])
    assert [str(v) for v, _ in got] == ["150.00", "19.99", "-19.99", "-150.00"]
