"""Named jobs load only the source tables that they read, and agree with a whole build."""

import os
import tempfile

from minidata import write_minidata
from vaultkit.model import SPECS_BY_NAME, VAULT_TABLES
from vaultkit.plans import jobs
from vaultkit.plans.warehouse import Warehouse


def _rows(wh, table):
    df = wh.vault_table(table)
    return sorted(map(repr, df.drop("created_at").collect()))


def test_one_vault_table_needs_only_its_source_table(spark):
    folder = write_minidata(tempfile.mkdtemp(prefix="vk-jobs-"))
    assert jobs.hub_user(spark, folder).count() > 0
    assert jobs.sat_user_details(spark, folder).filter("is_current = 1").count() > 0
    wh = jobs.warehouse(spark, folder, tables={"users"})
    root = wh.root.removeprefix("file:")
    assert os.listdir(f"{root}/source") == ["users"]
    assert {t for t in VAULT_TABLES if os.path.exists(f"{root}/vault/{t}")} == {
        t for t in VAULT_TABLES if SPECS_BY_NAME[t].source == "users"}

    jobs.warehouse(spark, folder)      # adds the other tables
    whole = Warehouse(spark, tempfile.mkdtemp(prefix="vk-whole-"))
    whole.build(folder)
    for table in VAULT_TABLES:
        assert _rows(wh, table) == _rows(whole, table), table
    assert wh.staged_changes().count() == whole.staged_changes().count()
