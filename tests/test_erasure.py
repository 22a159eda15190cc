"""Erasing users from a small vault that was built in two batches."""

import os

import pytest
from pyspark.sql import functions as F

from vaultkit.model import VAULT_TABLES
from vaultkit.plans import erasure, jobs, refresh


@pytest.fixture(scope="module")
def erased(spark, data_root):
    """The vault's tables before and after, the users, the report of two runs, and the warehouse."""
    wh, (rest,) = jobs._built_until(spark, os.path.join(data_root, "sf0.001"), ["2024-11-15 00:00:00"], "test-erasure")
    wh.apply_batch(1, wh.stage_changes(rest, 1), with_snapshot=False)
    before = {t: {r[0]: r.asDict() for r in wh.vault_table(t).collect()} for t in VAULT_TABLES}
    before["mart"] = sorted(map(str, refresh.purchase_rows(wh).collect()))
    # Read anew for each run, as a run deletes the files behind what was read before.
    chosen = lambda: wh.current("sat_user_details").filter("crc32(hub_user_bk) % 3 = 0").select(F.col("hub_user_bk").alias("user_external_id"))
    names = {r[0] for r in chosen().collect()}
    report = erasure.erase_users(wh, chosen()).collect()
    again = erasure.erase_users(wh, chosen()).collect()
    return wh, before, names, report, again


def _scope(before, user):
    orders = {r["hub_order_bk"] for r in before["lnk_order_user"].values() if r["hub_user_bk"] == user}
    parcels = {r["hub_shipment_bk"] for r in before["lnk_shipment_order"].values() if r["hub_order_bk"] in orders}
    wanted = {"sat_user_details": {user}, "sat_user_address": {user}, "sat_shipment_details": parcels}
    return {sat: [i for i, r in before[sat].items() if r[erasure.PERSONAL[sat][0]] in keys] for sat, keys in wanted.items()}


def test_report_counts_what_was_in_scope(erased):
    _, before, names, report, again = erased
    assert names and {r["user_external_id"] for r in report} == names
    for r in report:
        scope = _scope(before, r["user_external_id"])
        values = sum(before[sat][i][c] is not None for sat, ids in scope.items() for i in ids for c in erasure.PERSONAL[sat][1])
        assert list(r)[1:] == [*map(len, scope.values()), values]
    assert sorted(list(r)[:4] for r in again) == sorted(list(r)[:4] for r in report)
    assert {r["erased_values"] for r in again} == {0}


def test_only_personal_data_of_these_users_is_gone(erased):
    wh, before, names, _, _ = erased
    scope = {sat: set() for sat in erasure.PERSONAL}
    for user in names:
        for sat, ids in _scope(before, user).items():
            scope[sat].update(ids)
    for t in VAULT_TABLES:
        wanted = {i: {c: None if i in scope.get(t, ()) and c in erasure.PERSONAL[t][1] else v for c, v in r.items()} for i, r in before[t].items()}
        assert {r[0]: r.asDict() for r in wh.vault_table(t).collect()} == wanted, t
    assert sorted(map(str, refresh.purchase_rows(wh).collect())) == before["mart"]


def test_no_file_keeps_an_old_copy(erased):
    wh, _, names, _, _ = erased
    every = wh.spark.read.parquet(f"{wh.root}/vault/sat_user_details")
    assert every.filter(F.col("hub_user_bk").isin(*names) & F.coalesce("email", "first_name", "last_name", "phone").isNotNull()).count() == 0


def test_a_reopened_vault_reads_the_same(erased):
    wh = erased[0]
    reopened = type(wh)(wh.spark, wh.root)
    for t in ("hub_user", "sat_user_details", "sat_order_details"):
        assert sorted(map(str, reopened.vault_table(t).collect())) == sorted(map(str, wh.vault_table(t).collect()))
