"""CSV extracts: fields picked by name, extra columns ignored, lines numbered in file order."""

import os
import tempfile

from pyspark.sql import functions as F

from vaultkit.model import WAREHOUSES
from vaultkit.operators.ingest import ingest
from vaultkit.sources.extracts import csv_scan


def test_csv_fields_by_name_and_file_order(spark):
    folder = tempfile.mkdtemp(prefix="vk-csv-")
    # made-up warehouse lines; columns out of order plus one the table does not have
    header = "warehouse_code,extra,warehouse_id,warehouse_name,is_active,max_capacity_cubic_meters"
    lines = ['W1,x,1,"North, main",True,10.5', "W2,y,2,South,False,", "W1,z,3,Copy,True,1"]
    with open(os.path.join(folder, "warehouses.csv"), "w") as f:
        f.write("\n".join([header, *lines]) + "\n")
    raw = csv_scan(spark, folder, WAREHOUSES)
    rows = sorted(raw.select("line_no", "warehouse_id", "warehouse_code", "warehouse_name").collect())
    assert [(r[1], r[2], r[3]) for r in rows] == [("1", "W1", "North, main"), ("2", "W2", "South"),
                                                  ("3", "W1", "Copy")]
    assert "extra" not in raw.columns and raw.filter("manager_name is not null").count() == 0
    typed, rejects, _ = ingest(raw, WAREHOUSES)
    got = sorted((r["warehouse_code"], r["warehouse_id"]) for r in typed.collect())
    assert got == [("W1", 1), ("W2", 2)]          # the first W1 line wins
    assert rejects.count() == 0


def test_line_numbers_are_unique_over_files(spark):
    folder = tempfile.mkdtemp(prefix="vk-csv-")
    # made-up warehouse lines; both files begin with the same code
    for name, lines in {"a.csv": ["1,W1", "2,W2"], "b.csv": ["3,W1", "4,W3"]}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(["warehouse_id,warehouse_code", *lines]) + "\n")
    raw = csv_scan(spark, folder, WAREHOUSES)
    assert [r["warehouse_id"] for r in raw.orderBy("line_no").collect()] == ["1", "2", "3", "4"]
    assert raw.select("line_no").distinct().count() == 4
    first = raw.groupBy("warehouse_code").agg(F.min_by("warehouse_id", "line_no")).collect()
    assert sorted(map(tuple, first)) == [("W1", "1"), ("W2", "2"), ("W3", "4")]
