"""Type-2 history against a brute-force version, with keys split over many slices."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from vaultkit.operators.history import by_traffic, change_points, type2_versions, version_intervals

SCHEMA = "k string, ev_ord decimal(38,0), ev_chunk bigint, hash_diff string, source_ts timestamp_ntz"
T0 = dt.datetime(2024, 10, 1)


def brute_force(events):
    out = []
    for k in sorted({e[0] for e in events}):
        seq = sorted([e for e in events if e[0] == k], key=lambda e: e[1])
        versions, prev = [], None
        for e in seq:
            if prev is None or e[3] != prev:
                versions.append(e)
            prev = e[3]
        run = None
        starts = []
        for v in versions:
            run = v[4] if run is None else max(run, v[4])
            starts.append(run)
        for i, v in enumerate(versions):
            end = starts[i + 1] if i + 1 < len(versions) else None
            out.append((k, int(v[1]), starts[i], end, 0 if end is not None or i + 1 < len(versions) else 1))
    return sorted(out)


def run(spark, events):
    df = spark.createDataFrame([(k, Decimal(o), c, h, t) for k, o, c, h, t in events], SCHEMA)
    got = type2_versions(df, ["k"]).select("k", "ev_ord", "load_dts", "load_end_dts", "is_current")
    return sorted((r[0], int(r[1]), r[2], r[3], r[4]) for r in got.collect())


def test_a_a_b_a_gives_three_versions(spark):
    ev = [("u1", i, i // 2, h, T0 + dt.timedelta(hours=i)) for i, h in enumerate("AABA")]
    got = run(spark, ev)
    assert [g[1] for g in got] == [0, 2, 3]
    assert [g[4] for g in got] == [0, 0, 1]
    assert got[0][3] == got[1][2] and got[1][3] == got[2][2]


def test_late_source_time_keeps_intervals_positive(spark):
    # the third event arrives later but carries an older source time
    ev = [("k", 1, 0, "A", T0 + dt.timedelta(hours=5)), ("k", 2, 1, "B", T0 + dt.timedelta(hours=9)),
          ("k", 3, 2, "C", T0 + dt.timedelta(hours=1))]
    got = run(spark, ev)
    assert got[-1][4] == 1 and got[-1][2] == T0 + dt.timedelta(hours=9)
    assert all(g[3] is None or g[3] >= g[2] for g in got)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.sampled_from("XYZ"),
                          st.integers(0, 50)), min_size=1, max_size=60), st.integers(1, 5))
def test_matches_brute_force_for_any_slicing(spark, raw, width):
    events = []
    for i, (k, h, hours) in enumerate(raw):
        events.append((k, i + 1, (i + 1) // width, h, T0 + dt.timedelta(hours=hours)))
    assert run(spark, events) == brute_force(events)


def _both(rows, sliced):
    return version_intervals(change_points(rows, ["k"], sliced=sliced), ["k"], sliced=sliced)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot"]), st.sampled_from("XYZ"), st.integers(0, 50)),
                min_size=1, max_size=60), st.integers(0, 12))
def test_busy_and_usual_keys_have_one_history(spark, raw, limit):
    events = [(k, i + 1, (i + 1) // 3, h, T0 + dt.timedelta(hours=hours)) for i, (k, h, hours) in enumerate(raw)]
    df = spark.createDataFrame([(k, Decimal(o), c, h, t) for k, o, c, h, t in events], SCHEMA)
    got = by_traffic(df, ["k"], _both, limit).select("k", "ev_ord", "load_dts", "load_end_dts", "is_current").collect()
    assert sorted((r[0], int(r[1]), *r[2:]) for r in got) == brute_force(events)


def test_events_of_usual_keys_move_once(spark):
    plan = _both(spark.createDataFrame([], SCHEMA), False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "hot"]), st.sampled_from("XYZ")), min_size=1,
                max_size=40), st.integers(1, 4))
def test_sliced_neighbours_match_plain_order(spark, raw, width):
    from vaultkit.operators.history import neighbours
    rows = [(k, Decimal(i + 1), (i + 1) // width, h, T0 + dt.timedelta(hours=i))
            for i, (k, h) in enumerate(raw)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["k"], int(r["ev_ord"]), r["prev_hash_diff"], r["next_source_ts"], r["has_next"])
                 for r in neighbours(df, ["k"], ("hash_diff",), ("source_ts",)).collect())
    exp = []
    for k in {r[0] for r in rows}:
        seq = [r for r in rows if r[0] == k]
        for i, r in enumerate(seq):
            exp.append((k, int(r[1]), seq[i - 1][3] if i else None,
                        seq[i + 1][4] if i + 1 < len(seq) else None, i + 1 < len(seq)))
    assert got == sorted(exp)
