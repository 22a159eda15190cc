"""Vault loads over a tiny made-up data folder: full build, split batches and replays agree."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from minidata import U1, U2, user_record, write_minidata
from vaultkit.operators import changes as ch
from vaultkit.operators.vault import satellite_columns
from vaultkit.model import SPECS_BY_NAME, USERS
from vaultkit.operators.changes import decode_records
from vaultkit.operators.events import entity_events
from vaultkit.plans.store import VaultStore
from vaultkit.plans.warehouse import Warehouse
from vaultkit.sources.extracts import CHANGE_LOG_SCHEMA, read_change_log, read_extract

FIXED = [c for c in satellite_columns(SPECS_BY_NAME["sat_user_details"]) if c != "created_at"]


@pytest.fixture(scope="module")
def folder():
    return write_minidata(tempfile.mkdtemp(prefix="vk-mini-"))


def _sat(wh):
    return sorted(tuple(r) for r in wh.vault_table("sat_user_details").select(*FIXED).collect())


def _full(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vk-wh-"))
    wh.build(folder)
    return wh


def test_decode_and_quarantine(spark, folder):
    staged = ch.decode_records(ch.source_records(read_change_log(spark, folder)))
    ev = ch.change_events(staged).collect()
    assert len(ev) == 7                          # copy counted once, tombstone and heartbeat gone
    assert {r["op"] for r in ev if r["offset"] == 40} == {"r"}   # missing op reads as snapshot
    q = ch.quarantined(staged).collect()
    assert [(r["offset"], r["reason"]) for r in q] == [(30, "not_json")]


def test_full_build_history(spark, folder):
    wh = _full(spark, folder)
    rows = wh.vault_table("sat_user_details").filter(F.col("hub_user_bk") == U1).orderBy("seq").collect()
    # snapshot S, then A, (A), B, A: four versions, the last current
    assert [r["status"] for r in rows] == ["S", "A", "B", "A"]
    assert [r["is_current"] for r in rows] == [0, 0, 0, 1]
    assert all(r["load_end_dts"] is None or r["load_end_dts"] >= r["load_dts"] for r in rows)
    hub = {r["user_external_id"] for r in wh.vault_table("hub_user").collect()}
    assert hub == {U1, U2}                      # extract key lower-cased; blank key rejected
    # the snapshot row and the first change differ in email, so both are versions; the
    # delete is ignored (the user stays current) and a later change still loads
    u2 = wh.vault_table("sat_user_details").filter(F.col("hub_user_bk") == U2).orderBy("seq").collect()
    assert [r["status"] for r in u2] == ["active", "active", "closed"]
    assert [r["is_current"] for r in u2] == [0, 0, 1]


def test_split_batches_and_replay_match_full_build(spark, folder):
    full = _sat(_full(spark, folder))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vk-wh-"))
    wh.load_extracts(folder)
    log = read_change_log(spark, folder)
    first = F.col("offset") <= 20
    wh.apply_batch(0, wh.stage_changes(log.filter(first), 0), with_snapshot=True)
    wh.apply_batch(1, wh.stage_changes(log.filter(~first), 1), with_snapshot=False)
    assert _sat(wh) == full
    assert [tuple(r)[2:4] for r in wh.quarantined_changes().collect()] == [(30, "not_json")]
    wh.apply_batch(2, wh.stage_changes(log, 2), with_snapshot=False)      # the whole log again
    assert _sat(wh) == full
    wh.apply_batch(1, wh.staged_changes(), with_snapshot=False)          # a retried batch id
    assert _sat(wh) == full
    assert wh.vault_table("hub_user").count() == 2


def test_reopened_vault_goes_on(spark, folder):
    full = _sat(_full(spark, folder))
    root = tempfile.mkdtemp(prefix="vk-wh-")
    wh = Warehouse(spark, root)
    wh.load_extracts(folder)
    log = read_change_log(spark, folder)
    first = F.col("offset") <= 20
    wh.apply_batch(0, wh.stage_changes(log.filter(first), 0), with_snapshot=True)
    again = Warehouse(spark, root)
    again.apply_batch(1, again.stage_changes(log.filter(~first), 1), with_snapshot=False)
    assert _sat(again) == full and again.vault_table("hub_user").count() == 2


def _two_partitions(spark):
    """Changes of one user, made up, from two log partitions."""
    t = "user_service.public.users"
    rows = [(t, part, off, "{}", user_record(1, U1, status, ts_ms=1728000000000 + 1000 * ts),
             dt.datetime(2024, 10, 2) + dt.timedelta(hours=off))
            for part, off, status, ts in [(0, 1, "A", 5), (0, 2, "B", 1), (0, 9, "B", 7), (1, 1, "B", 3), (1, 4, "B", 2), (1, 5, "C", 9), (2, 1, "C", 4)]]
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)


@pytest.fixture(scope="module")
def loaded(spark, folder):
    """Typed users that several vaults start from."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vk-wh-"))
    wh.load_delivery({"users": read_extract(spark, folder, USERS)})
    return wh


def _user_tables(spark, loaded, batches, compact_after=None):
    """User hub and satellite fed in batches; each batch names the log records it brings."""
    store, log = VaultStore(spark, tempfile.mkdtemp(prefix="vk-store-")), _two_partitions(spark)
    staged = ch.table_changes(ch.decode_records(ch.source_records(log)), USERS).persist()
    for i, wanted in enumerate(batches):
        for tbl in ("hub_user", "sat_user_details"):
            events = entity_events(loaded.source_rows(USERS) if i == 0 else None, staged.filter(wanted), USERS)
            store.add(tbl, events, i, dt.datetime(2025, 1, 1))
        store.commit()
        if i == compact_after:
            store.compact()
            store = VaultStore(spark, store.root)
    hub = store.read("hub_user").select("user_external_id", "load_dts").collect()
    return sorted(map(tuple, hub)), sorted(map(str, store.read("sat_user_details").select(*FIXED).collect()))


@pytest.mark.parametrize("batches,compact_after", [
    (["partition = 1", "partition = 0", "partition = 2"], None),        # one partition runs ahead
    (["partition = 2", "partition = 1 and offset < 5", "partition = 0 or offset = 5"], 1),
    (["offset < 2", "offset = 2", "offset > 2", "true"], 2),            # the whole log again after compaction
    (["false", "partition = 1", "offset < 3", "true"], 0)])
def test_any_pace_of_the_partitions_gives_one_history(spark, loaded, batches, compact_after):
    assert _user_tables(spark, loaded, batches, compact_after) == _user_tables(spark, loaded, ["true"])


def test_a_second_delivery_adds_only_new_keys(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vk-wh-"))
    schema = "line_no long, " + ", ".join(f"{c.name} string" for c in USERS.columns)
    user = lambda line, serial, key, name: tuple({"line_no": line, "user_id": serial, "user_external_id": key, "email": "a@x.test",
                                                  "first_name": name}.get(f.split()[0]) for f in schema.split(", "))
    wh.load_delivery({"users": spark.createDataFrame([user(5, "1", U1, "stored")], schema)}, 1)
    later = {"users": spark.createDataFrame([user(1, "3", U1.upper(), "late"), user(2, "2", U2, "new"), user(3, "x", U2, "bad")], schema)}
    for delivery in (2, 2, 3):   # loaded again under its own and another number
        wh.load_delivery(later, delivery)
    rows = wh.source_rows("users", with_delivery=True).select("line_no", "first_name", "delivery").collect()
    assert sorted(map(tuple, rows)) == [(2, "new", 2), (5, "stored", 1)]


def test_text_after_a_json_object_is_set_aside(spark):
    records = [("shop.public.orders", 0, i, None, v) for i, v in enumerate(
        ['{"order_id": 1}', '{"order_id": 1} trailing', '{"order_id": 2}}', '{"order_id": 1},{"order_id": 2}',
         '{"order_id": 1}]', '{"order_id": 1}] trailing ['])]
    log = spark.createDataFrame(records, "topic string, partition int, offset bigint, msg_key string, value string").withColumn(
        "ingested_at", F.lit("2024-10-01").cast("timestamp_ntz"))
    got = decode_records(log).orderBy("offset").collect()
    assert [r["reason"] for r in got] == [None] + ["not_json"] * 5
