"""Invariant checks of a built vault.

Hubs and links: no key stored twice. Satellites: exactly one current row per
key, each version ending where the next begins (in log order), no version
ending before it starts, and no version repeating the previous version's hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.model import HUBS, LINKS, SATELLITES
from vaultkit.operators.history import neighbours


def _row(tbl: str, check: str, violations: F.Column, df: DataFrame) -> DataFrame:
    return df.agg(violations.cast("bigint").alias("violations")).select(
        F.lit(tbl).alias("tbl"), F.lit(check).alias("check"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def audit_vault(tables: dict[str, DataFrame]) -> DataFrame:
    out = []
    for h in HUBS:
        dup = tables[h.name].groupBy(h.key).count().filter(F.col("count") > 1)
        out.append(_row(h.name, "duplicate_key", F.count(F.lit(1)), dup))
    for lk in LINKS:
        names = [k for k, _ in lk.keys]
        dup = tables[lk.name].groupBy(*names).count().filter(F.col("count") > 1)
        out.append(_row(lk.name, "duplicate_key", F.count(F.lit(1)), dup))
    for s in SATELLITES:
        keys = list(s.key_columns)
        sat = tables[s.name]
        cur = (sat.groupBy(*keys).agg(F.count_if(F.col("is_current") == 1).alias("n"))
               .filter(F.col("n") != 1))
        out.append(_row(s.name, "current_count", F.count(F.lit(1)), cur))
        # neighbours in history order, sliced so that no task holds a whole key
        seqd = neighbours(sat, keys, prev_cols=("hash_diff",), next_cols=("load_dts",))
        gap = F.count_if(F.col("has_next") & ~F.col("load_end_dts").eqNullSafe(F.col("next_load_dts")))
        out.append(_row(s.name, "gap", gap, seqd))
        neg = F.count_if(F.col("load_end_dts") < F.col("load_dts"))
        out.append(_row(s.name, "negative_interval", neg, sat))
        rep = F.count_if(F.col("prev_hash_diff") == F.col("hash_diff"))
        out.append(_row(s.name, "repeated_hash", rep, seqd))
    res = out[0]
    for r in out[1:]:
        res = res.unionByName(r)
    return res
