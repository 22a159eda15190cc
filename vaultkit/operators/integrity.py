"""The source databases' integrity rules, applied to whole tables.

Child rows are the ingested extract rows plus the non-delete change records;
parent keys are the parents' ingested business keys plus the keys of their
non-delete records. Every check is a semi or anti join on pre-aggregated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.model import FOREIGN_KEYS, TABLES_BY_NAME


def _union(dfs):
    out = None
    for d in dfs:
        out = d if out is None else out.unionByName(d)
    return out


def child_keys(table: str, column: str, rows: DataFrame | None, changes: DataFrame) -> DataFrame:
    """(row_id, key) of a child table's ingested rows and non-delete records."""
    t = TABLES_BY_NAME[table]
    parts = []
    if rows is not None:
        parts.append(rows.select(F.col(t.serial).alias("row_id"), F.col(column).alias("key")))
    parts.append(changes.filter((F.col("table_name") == table) & (F.col("op") != "d")
                                & F.col("reason").isNull())
                 .select(F.col("row_id"), F.col(column).alias("key")))
    return _union(parts)


def parent_keys(table: str, rows: DataFrame | None, changes: DataFrame) -> DataFrame:
    t = TABLES_BY_NAME[table]
    key = t.business_key
    parts = []
    if rows is not None:
        parts.append(rows.select(F.col(key).alias("key")))
    parts.append(changes.filter((F.col("table_name") == table) & (F.col("op") != "d")
                                & F.col("reason").isNull())
                 .select(F.col(key).alias("key")))
    return _union(parts).filter(F.col("key").isNotNull()).distinct()


def check_foreign_keys(rows_by_table: dict, changes: DataFrame) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key exactly."""
    out = []
    for fk in FOREIGN_KEYS:
        kids = (child_keys(fk.child, fk.child_column, rows_by_table.get(fk.child), changes)
                .filter(F.col("key").isNotNull()).distinct())
        missing = kids.join(parent_keys(fk.parent, rows_by_table.get(fk.parent), changes),
                            "key", "left_anti")
        out.append(missing.select(F.lit(fk.name).alias("fk_name"),
                                  F.col("row_id").alias("child_row_id"),
                                  F.col("key").alias("missing_key")))
    return _union(out)


def deleted_keys(table: str, changes: DataFrame) -> DataFrame:
    t = TABLES_BY_NAME[table]
    return (changes.filter((F.col("table_name") == table) & (F.col("op") == "d")
                           & F.col("reason").isNull())
            .select(F.col(t.business_key).alias("key")).filter(F.col("key").isNotNull()).distinct())


def delete_cascade(rows_by_table: dict, changes: DataFrame) -> DataFrame:
    """Child rows that a logged parent delete removes through a cascading key."""
    out = []
    for fk in [f for f in FOREIGN_KEYS if f.on_delete == "cascade"]:
        kids = child_keys(fk.child, fk.child_column, rows_by_table.get(fk.child), changes)
        hit = kids.join(deleted_keys(fk.parent, changes), "key", "left_semi")
        out.append(hit.select(F.lit(fk.child).alias("table_name"), "row_id",
                              F.col("key").alias("parent_key")))
    return (_union(out).groupBy("table_name", "row_id")
            .agg(F.min("parent_key").alias("parent_key")))


def delete_restrict(rows_by_table: dict, changes: DataFrame) -> DataFrame:
    """Logged deletes of referenced products, warehouses and pickup points, flagged as blocked."""
    out = []
    for fk in [f for f in FOREIGN_KEYS if f.on_delete == "restrict"]:
        parent = TABLES_BY_NAME[fk.parent]
        deletes = (changes.filter((F.col("table_name") == fk.parent) & (F.col("op") == "d")
                                  & F.col("reason").isNull())
                   .select(F.col("row_id"), F.col(parent.business_key).alias("business_key")))
        used = (child_keys(fk.child, fk.child_column, rows_by_table.get(fk.child), changes)
                .select(F.col("key").alias("business_key")).filter(F.col("business_key").isNotNull())
                .distinct().withColumn("_used", F.lit(True)))
        flagged = deletes.join(used, "business_key", "left")
        out.append(flagged.select(F.lit(fk.parent).alias("table_name"), "row_id", "business_key",
                                  F.coalesce(F.col("_used"), F.lit(False)).alias("blocked")))
    return (_union(out).groupBy("table_name", "row_id")
            .agg(F.max("business_key").alias("business_key"), F.max("blocked").alias("blocked")))


def key_renames(table: str, rows: DataFrame | None, changes: DataFrame) -> DataFrame:
    """(old_key, new_key) for parent rows whose business key changed; chains end at the last key.

    Per serial id: the last key (by event order) and every other key the row
    carried. Both are hash aggregates, so a row with a long history stays cheap.
    """
    from vaultkit.operators.events import event_order
    t = TABLES_BY_NAME[table]
    key = t.business_key
    parts = []
    if rows is not None:
        parts.append(rows.select(F.col(t.serial).alias("row_id"), F.col(key).alias("key"),
                                 event_order(0, F.lit(0), F.col("line_no")).alias("ord")))
    parts.append(changes.filter((F.col("table_name") == table) & (F.col("op") != "d")
                                & F.col("reason").isNull())
                 .select("row_id", F.col(key).alias("key"),
                         event_order(1, F.col("partition"), F.col("offset")).alias("ord")))
    ev = _union(parts).filter(F.col("row_id").isNotNull())
    last = ev.groupBy("row_id").agg(F.max_by("key", "ord").alias("new_key"))
    carried = ev.filter(F.col("key").isNotNull()).select("row_id", F.col("key").alias("old_key")).distinct()
    return (carried.join(last, "row_id")
            .filter(F.col("new_key").isNotNull() & (F.col("old_key") != F.col("new_key")))
            .select("old_key", "new_key"))


def update_cascade(rows_by_table: dict, changes: DataFrame) -> DataFrame:
    """Child references to a renamed parent key, with the key they should carry now."""
    out = []
    renames = {}
    for fk in FOREIGN_KEYS:
        if fk.parent not in renames:
            renames[fk.parent] = key_renames(fk.parent, rows_by_table.get(fk.parent), changes)
        kids = (child_keys(fk.child, fk.child_column, rows_by_table.get(fk.child), changes)
                .filter(F.col("key").isNotNull()).distinct())
        hit = kids.join(renames[fk.parent], kids["key"] == F.col("old_key"))
        out.append(hit.select(F.lit(fk.name).alias("fk_name"), F.col("row_id").alias("child_row_id"),
                              "old_key", "new_key"))
    return (_union(out).groupBy("fk_name", "child_row_id", "old_key")
            .agg(F.min("new_key").alias("new_key")))
