import datetime as dt
import tempfile

from vaultkit.plans.mart_store import MartStore
from vaultkit.plans.store import upsert_by_key


def test_replaced_dates_and_readers_before(spark):
    marts = MartStore(spark, tempfile.mkdtemp(prefix="vk-mart-"))
    day = lambda n: dt.date(2024, 1, n)
    df = spark.createDataFrame([(day(1), 1), (day(2), 2), (day(3), 3)], "d date, v int")
    rows = lambda read: sorted(map(tuple, read.collect()))
    assert rows(marts.read("m", df.schema, "d")) == [] and marts.built_with("m") is None
    marts.replace("m", df, "d", 0)
    before = marts.read("m", df.schema, "d")
    marts.replace("m", spark.createDataFrame([(day(3), 4), (day(4), 5)], df.schema), "d", 1, [day(2), day(3), day(4)])
    assert rows(marts.read("m", df.schema, "d")) == [(day(1), 1), (day(3), 4), (day(4), 5)]   # date 2 is cleared
    marts.replace("m", df.limit(0), "d", 2, [day(3)])
    assert rows(marts.read("m", df.schema, "d")) == [(day(1), 1), (day(4), 5)]
    assert rows(before) == rows(df) and marts.built_with("m") == 2
    marts.replace("m", df, "d", 3)
    assert rows(marts.read("m", df.schema, "d")) == rows(df)


def test_latest_row_of_a_batch_wins(spark):
    target = spark.createDataFrame([(1, 0, "old")], "k int, at int, v string")
    batch = spark.createDataFrame([(1, 2, "last"), (1, 1, "first"), (None, 1, "new")], target.schema)
    got = upsert_by_key(target, batch, ["k"], latest_by="at").collect()
    assert sorted(r["v"] for r in got) == ["last", "new"] and len(got) == 2


def test_upsert_replaces_by_null_safe_key(spark):
    target = spark.createDataFrame([(1, None, "old"), (2, "a", "keep")], "k int, k2 string, v string")
    batch = spark.createDataFrame([(1, None, "new"), (3, "b", "add")], "k int, k2 string, v string")
    got = sorted(tuple(r) for r in upsert_by_key(target, batch, ["k", "k2"]).collect())
    assert got == [(1, None, "new"), (2, "a", "keep"), (3, "b", "add")]
    again = sorted(tuple(r) for r in upsert_by_key(upsert_by_key(target, batch, ["k", "k2"]), batch,
                                                   ["k", "k2"]).collect())
    assert again == got
