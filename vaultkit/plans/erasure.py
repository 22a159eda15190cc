"""Erases the personal data of chosen users from the vault's whole history."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.plans.warehouse import Warehouse

# Per satellite: the column that leads to a user, and the personal data.
PERSONAL = {
    "sat_user_details": ("hub_user_bk", ("email", "first_name", "last_name", "phone", "date_of_birth")),
    "sat_user_address": ("user_external_id", ("street_address", "postal_code", "apartment")),
    "sat_shipment_details": ("hub_shipment_bk", ("recipient_name", "delivery_notes")),
}
COUNTS = {"sat_user_details": "user_versions", "sat_user_address": "address_versions", "sat_shipment_details": "shipment_versions"}


def _in_scope(wh: Warehouse, users: DataFrame) -> dict[str, DataFrame]:
    """Rows (user, key) for each satellite: the keys whose versions hold data of the user."""
    own = users.select("user", F.col("user").alias("key"))
    orders = wh.vault_table("lnk_order_user").select("hub_order_bk", F.col("hub_user_bk").alias("user")).join(users, "user", "left_semi")
    parcels = wh.vault_table("lnk_shipment_order").join(orders, "hub_order_bk").select("user", F.col("hub_shipment_bk").alias("key")).distinct()
    return {"sat_user_details": own, "sat_user_address": own, "sat_shipment_details": parcels}


def _measured(wh: Warehouse, users: DataFrame, scope: dict[str, DataFrame]) -> DataFrame:
    """Versions and values in scope for each user."""
    columns = [*COUNTS.values(), "erased_values"]
    parts = [users.select("user", *[F.lit(0).cast("long").alias(c) for c in columns])]
    for sat, (key, personal) in PERSONAL.items():
        filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("long") for c in personal])
        versions = wh.vault_table(sat).select(F.col(key).alias("key"), filled.alias("filled")).groupBy("key").agg(
            F.count(F.lit(1)).alias("versions"), F.sum("filled").alias("filled"))
        counts = {COUNTS[sat]: F.col("versions"), "erased_values": F.col("filled")}
        parts.append(scope[sat].join(versions, "key").select("user", *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in columns]))
    return (reduce(DataFrame.unionByName, parts).groupBy(F.col("user").alias("user_external_id"))
            .agg(*[F.sum(c).alias(c) for c in columns]))


def erase_users(wh: Warehouse, users: DataFrame) -> DataFrame:
    """Set the personal data of users (``user_external_id``) to NULL in current and closed versions alike.

    Keys, intervals and change hashes stay, so marts don't change and later batches merge as before.
    Returns what was in scope for each user. The three satellites change at once; a run that stopped
    before changed nothing, and repeating one that had ended finds no values left.

    The vault's old files are deleted if this session's warehouse object wrote them. Those of an earlier
    process are named in the log as a warning, for whoever looks after the storage to remove.
    Extracts and staged changes are not part of the vault and keep their retention rules.
    """
    work = f"{wh.root}/erasures/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return wh.spark.read.schema(df.schema).parquet(f"{work}/{name}")

    # Written first: both are read off the files that go.
    chosen = stored(users.select(F.col("user_external_id").alias("user")).dropna().distinct(), "users")
    scope = _in_scope(wh, chosen)
    report = stored(_measured(wh, chosen, scope), "report")

    def without_personal_data(sat: str):
        key, personal = PERSONAL[sat]
        marked = scope[sat].select(F.col("key").alias(key)).distinct().withColumn("_erase", F.lit(True))
        return lambda rows: (rows.join(marked, key, "left").withColumns({c: F.when(F.col("_erase").isNull(), F.col(c)) for c in personal})
                             .select(*rows.columns))

    wh.store.rewrite({sat: without_personal_data(sat) for sat in PERSONAL})
    return report
