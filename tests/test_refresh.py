"""The scheduled refresh of both marts, over a small real log cut at the last run."""

import os
from collections import defaultdict

import pytest

from vaultkit.operators import marts
from vaultkit.plans import jobs, refresh


@pytest.fixture(scope="module")
def run(spark, data_root):
    """The marts before and after a refresh, its report, and the warehouse."""
    wh, (new,) = jobs._built_until(spark, os.path.join(data_root, "sf0.001"), ["2024-12-25 00:00:00"], "test-nightly")
    for mart in refresh.MARTS:
        refresh.build_mart(wh, mart)
    before = {m: refresh.read_mart(wh, m).collect() for m in refresh.MARTS}
    wh.apply_batch(1, wh.stage_changes(new, 1), with_snapshot=False)
    report = refresh.refresh_marts(wh).collect()
    return wh, before, {m: refresh.read_mart(wh, m).collect() for m in refresh.MARTS}, report


def test_marts_equal_a_full_rebuild(run):
    wh, _, after, _ = run
    assert sorted(map(str, after["purchase_analytics"])) == sorted(map(str, refresh.purchase_rows(wh).collect()))
    assert sorted(map(str, after["warehouse_delivery"])) == sorted(map(str, refresh.delivery_rows(wh).collect()))


def test_report_names_the_dates_that_differ(run):
    _, before, after, report = run
    wanted = []
    for mart, (date_column, amount) in refresh.MARTS.items():
        sides = []
        for rows in (before[mart], after[mart]):
            by_day = defaultdict(list)
            for r in rows:
                by_day[r[date_column]].append(r)
            sides.append(by_day)
        total = lambda rows: sum(r[amount] for r in rows if r[amount] is not None) if any(r[amount] is not None for r in rows) else None
        for day in set(sides[0]) | set(sides[1]):
            old, new = (side.get(day, []) for side in sides)
            if sorted(map(str, old)) != sorted(map(str, new)):
                wanted.append((mart, day, len(old), len(new), total(old), total(new)))
    assert len(wanted) > 0 and sorted(map(tuple, report), key=str) == sorted(wanted, key=str)


def test_nothing_new_changes_nothing(run):
    wh, _, after, _ = run
    assert refresh.refresh_marts(wh).collect() == []
    assert wh.marts.built_with("warehouse_delivery") == wh.last_batch() == 1
    assert refresh.read_mart(wh, "warehouse_delivery").columns == list(marts.DELIVERY_COLUMNS)
