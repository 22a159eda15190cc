from vaultkit.operators.ingest import first_line_per_key


def test_first_line_per_key(spark):
    lines = spark.createDataFrame([(3, "a", "late"), (1, "a", "first"), (2, "b", "only"), (4, None, "no key")], "line_no long, k string, v string")
    kept = first_line_per_key(lines, "k")
    assert sorted(r["v"] for r in kept.collect()) == ["first", "only"]
    # Nothing is broadcast: keys stay with the tasks, however many there are.
    assert "Join" not in kept._jdf.queryExecution().executedPlan().toString()
