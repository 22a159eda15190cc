"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the eight extract tables (``<service>_<table>.parquet``) and
the change log (``cdc_messages.parquet``). Jobs that need the warehouse share
one warehouse per (session, data_dir): the extracts are loaded, the change log
staged and the vault built once, into a fresh folder under the session's
checkpoint folder, and later jobs read the stored tables. A job that reads only some source
tables has only those loaded, staged and built; later jobs add what they lack.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.model import (EXTRACT_TABLES, HUBS, LINKS, SATELLITES, SOURCE_TABLES, TABLES_BY_NAME,
                            USERS, VAULT_TABLES, SatelliteSpec)
from vaultkit.operators import changes as ch
from vaultkit.operators import cohorts, dashboards, drift, integrity, lookback, order_reports
from vaultkit.operators.events import entity_events, snapshot_event_rows
from vaultkit.operators.ingest import conform_extract, ingest, key_violations, reject_rows
from vaultkit.operators.mirror import mirror_table, rows_left_at_source
from vaultkit.operators.vault import satellite_columns, satellite_events
from vaultkit.plans import erasure, refresh
from vaultkit.plans.store import upsert_by_key
from vaultkit.plans.warehouse import Warehouse
from vaultkit.session import apply_conf, new_work_root
from vaultkit.sources.extracts import read_change_log, read_extract

log = logging.getLogger("vaultkit")
_LOCK = threading.Lock()
_WAREHOUSES: dict = {}


def _state(spark: SparkSession, data_dir: str) -> dict:
    apply_conf(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    with _LOCK:
        st = _WAREHOUSES.get(key)
        if st is None:
            st = {"wh": Warehouse(spark, new_work_root(spark, "warehouse")), "source": set(), "changes": set(), "vault": set()}
            _WAREHOUSES[key] = st
    return st


def warehouse(spark: SparkSession, data_dir: str, need: str = "vault", tables=None) -> Warehouse:
    """The shared warehouse of this data folder, loaded as far as ``need`` requires.

    ``tables`` names the source tables that a job reads, if not all; nothing is loaded for others.
    """
    st = _state(spark, data_dir)
    wh: Warehouse = st["wh"]

    def missing(step, known):
        return [t for t in known if t.name not in st[step] and (tables is None or t.name in tables)]

    if lacking := missing("source", EXTRACT_TABLES):
        wh.load_extracts(data_dir, lacking)
        st["source"] |= {t.name for t in lacking}
    if need in ("changes", "vault") and (lacking := missing("changes", SOURCE_TABLES)):
        wh.stage_changes(read_change_log(spark, data_dir), len(st["changes"]), lacking)
        st["changes"] |= {t.name for t in lacking}
    if need == "vault" and (lacking := missing("vault", EXTRACT_TABLES)):
        wh.apply_batch(0, wh.staged_changes(), with_snapshot=True, tables=lacking)
        st["vault"] |= {t.name for t in lacking}
    return wh


def _rows_by_table(wh: Warehouse) -> dict:
    return {t.name: wh.source_rows(t) for t in EXTRACT_TABLES}


# ------------------------------------------------------------------ ingest

def _ingest_job(table):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        wh = warehouse(spark, data_dir, "source", {table.name})
        return wh.source_rows(table).select(*[c.name for c in table.columns])
    job.__name__ = f"ingest_{table.name}"
    job.__doc__ = (f"Typed {table.name} rows: rejected lines quarantined, "
                   + ("every accepted line kept." if table.business_key is None
                      else f"the first line per {table.business_key} kept."))
    return job


ingest_users, ingest_user_addresses, ingest_products, ingest_orders, ingest_order_items, \
    ingest_warehouses, ingest_pickup_points, ingest_shipments = [_ingest_job(t) for t in EXTRACT_TABLES]


def load_all_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all eight extracts, parents first, into a fresh warehouse; line counts per table."""
    wh = Warehouse(spark, new_work_root(spark, "extracts"))
    out = None
    for name, counts in wh.load_extracts(data_dir):
        row = counts.select(F.lit(name).alias("table_name"), "lines_read", "accepted",
                            (F.col("lines_read") - F.col("accepted")).alias("rejected"), "written")
        out = row if out is None else out.unionByName(row)
    return out


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract field that makes its line unloadable, with the reason."""
    out = None
    for t in EXTRACT_TABLES:
        r = reject_rows(conform_extract(read_extract(spark, data_dir, t), t), t)
        out = r if out is None else out.unionByName(r)
    return out


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines whose business key is missing or not unique."""
    out = None
    for t in [t for t in EXTRACT_TABLES if t.business_key]:
        r = key_violations(read_extract(spark, data_dir, t), t)
        out = r if out is None else out.unionByName(r)
    return out


# ------------------------------------------------------------- change log

def decode_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per distinct decodable change record of the source topics."""
    return ch.change_events(warehouse(spark, data_dir, "changes").staged_changes())


def quarantine_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that cannot be decoded, with the reason and raw text."""
    return ch.quarantined(warehouse(spark, data_dir, "changes").staged_changes())


def decode_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders topic decoded into fully typed order rows."""
    staged = warehouse(spark, data_dir, "changes", {"orders"}).staged_changes()
    t = TABLES_BY_NAME["orders"]
    return ch.table_changes(staged, t).select(
        "topic", "partition", "offset", "op", "source_ts", "deleted", *[c.name for c in t.columns])


def snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested source rows as snapshot events that precede every logged change."""
    wh = warehouse(spark, data_dir, "source")
    out = None
    for t in EXTRACT_TABLES:
        r = snapshot_event_rows(wh.source_rows(t), t)
        out = r if out is None else out.unionByName(r)
    return out


def event_hash_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change-detection hash of every user event (snapshot rows and changes)."""
    wh = warehouse(spark, data_dir, "changes", {USERS.name})
    events = entity_events(wh.source_rows(USERS), ch.table_changes(wh.staged_changes(), USERS), USERS)
    spec = next(s for s in SATELLITES if s.name == "sat_user_details")
    return satellite_events(events, spec).select("hub_user_bk", "seq", "hash_diff")


def mirror_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table as of the end of the log: extract plus changes, deletes removed."""
    wh = warehouse(spark, data_dir, "changes", {"orders"})
    t = TABLES_BY_NAME["orders"]
    return mirror_table(wh.source_rows(t), ch.table_changes(wh.staged_changes(), t), t)


# ------------------------------------------------------------------ vault

def _vault_job(name):
    spec = next(s for s in (*HUBS, *LINKS, *SATELLITES) if s.name == name)

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        df = warehouse(spark, data_dir, tables={spec.source}).vault_table(name)
        if isinstance(spec, SatelliteSpec):
            return df.select(*satellite_columns(spec))
        return df
    job.__name__ = name
    job.__doc__ = f"The {name} vault table built from the extracts and the whole change log."
    return job


(hub_user, hub_address, hub_order, hub_product, hub_warehouse, hub_pickup_point,
 hub_shipment) = [_vault_job(h.name) for h in HUBS]
(lnk_user_address, lnk_order_user, lnk_order_product, lnk_shipment_order,
 lnk_shipment_warehouse, lnk_shipment_pickup_point) = [_vault_job(lk.name) for lk in LINKS]
(sat_user_details, sat_user_address, sat_order_details, sat_product_details,
 sat_order_item_details, sat_warehouse_details, sat_pickup_point_details,
 sat_shipment_details) = [_vault_job(s.name) for s in SATELLITES]


def vault_summary(wh: Warehouse) -> DataFrame:
    """Rows, keys and current rows of each of the 21 vault tables."""
    out = None
    for name in VAULT_TABLES:
        spec = next(s for s in (*HUBS, *LINKS, *SATELLITES) if s.name == name)
        df = wh.vault_table(name)
        if isinstance(spec, SatelliteSpec):
            keys = list(spec.key_columns)
            row = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.count_distinct(*[F.col(k) for k in keys]).alias("key_count"),
                         F.count_if(F.col("is_current") == 1).alias("current_count"))
        else:
            keys = [spec.key] if hasattr(spec, "key") else [k for k, _ in spec.keys]
            row = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.count_distinct(*[F.col(k) for k in keys]).alias("key_count"),
                         F.lit(None).cast("bigint").alias("current_count"))
        row = row.select(F.lit(name).alias("tbl"), "row_count", "key_count", "current_count")
        out = row if out is None else out.unionByName(row)
    return out


def build_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 21 vault tables into a fresh warehouse; one summary row per table."""
    wh = Warehouse(spark, new_work_root(spark, "vault"))
    wh.build(data_dir)
    return vault_summary(wh)


def incremental_vault_batch(spark: SparkSession, data_dir: str,
                            cut: str = "2024-11-15 00:00:00") -> DataFrame:
    """Build from records that arrived before ``cut``, then merge the rest as a second batch."""
    wh, (rest,) = _built_until(spark, data_dir, [cut], "incremental")
    wh.apply_batch(1, wh.stage_changes(rest, 1), with_snapshot=False)
    spec = next(s for s in SATELLITES if s.name == "sat_order_details")
    return wh.vault_table(spec.name).select(*satellite_columns(spec))


def audit_vault_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invariant violations of the built vault (every count is 0 for a sound vault)."""
    from vaultkit.operators.audit import audit_vault
    wh = warehouse(spark, data_dir)
    return audit_vault({n: wh.vault_table(n) for n in VAULT_TABLES})


# ------------------------------------------------------------------ marts

def _stored_mart(spark, data_dir, name):
    wh = warehouse(spark, data_dir)
    if wh.marts.built_with(name) is None:
        refresh.build_mart(wh, name)
    return refresh.read_mart(wh, name)


def purchase_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases per product; the stored mart is replaced as a whole."""
    return _stored_mart(spark, data_dir, "purchase_analytics")


def warehouse_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery figures per dispatch date and warehouse, for all dates; stored by date."""
    return _stored_mart(spark, data_dir, "warehouse_delivery")


def refresh_delivery_date(spark: SparkSession, data_dir: str, day=None,
                          run_date: str | None = "2024-12-16") -> DataFrame:
    """Rebuild one business date (default: the run date minus one day) of the stored delivery mart."""
    from vaultkit.functions.calendar import business_date
    day = _dt.date.fromisoformat(str(day)) if day is not None else business_date(run_date)
    warehouse_delivery(spark, data_dir)
    refresh.refresh_delivery_days(warehouse(spark, data_dir), [day])
    return warehouse_delivery(spark, data_dir).filter(F.col("shipment_date") == F.lit(day))


def upsert_purchase_analytics(spark: SparkSession, data_dir: str,
                              target_before: str = "2024-12-01",
                              batch_from: str = "2024-11-01") -> DataFrame:
    """Upsert recomputed purchase rows (dates from ``batch_from``) into a mart built earlier.

    The stored mart comes from a vault holding only the changes made before
    ``target_before``; the batch is the full recomputation's rows from ``batch_from``.
    """
    wh_full = warehouse(spark, data_dir)
    wh_old = Warehouse(spark, new_work_root(spark, "upsert"))
    wh_old.load_extracts(data_dir)
    staged = wh_full.staged_changes().filter(
        F.col("source_ts") < F.lit(target_before).cast("timestamp_ntz"))
    wh_old.apply_batch(0, staged, with_snapshot=True)
    refresh.build_mart(wh_old, "purchase_analytics")
    batch = purchase_analytics(spark, data_dir).filter(
        F.col("purchase_date") >= F.lit(batch_from).cast("date"))
    merged = upsert_by_key(refresh.read_mart(wh_old, "purchase_analytics"), batch, ["purchase_date", "product_id"])
    wh_old.marts.replace("purchase_analytics", merged, "purchase_date", 0)
    return refresh.read_mart(wh_old, "purchase_analytics")


def _built_until(spark: SparkSession, data_dir: str, cuts: list[str], label: str):
    """A fresh warehouse with the extracts and the log until the first cut, and the further slices of the log."""
    wh = Warehouse(spark, new_work_root(spark, label))
    wh.load_extracts(data_dir)
    log_df, arrived = read_change_log(spark, data_dir), F.col("ingested_at")
    edges = [None, *[F.lit(c).cast("timestamp_ntz") for c in cuts], None]
    slices = [log_df.filter((F.lit(True) if low is None else arrived >= low) & (F.lit(True) if high is None else arrived < high))
              for low, high in zip(edges, edges[1:])]
    wh.apply_batch(0, wh.stage_changes(slices[0], 0), with_snapshot=True)
    return wh, slices[1:]


def nightly_refresh(spark: SparkSession, data_dir: str, last_run: str = "2024-12-25 00:00:00") -> DataFrame:
    """Merge what arrived since the last run, bring both marts up to date and report the dates that changed."""
    wh, (new,) = _built_until(spark, data_dir, [last_run], "nightly")
    for mart in refresh.MARTS:
        refresh.build_mart(wh, mart)
    wh.apply_batch(1, wh.stage_changes(new, 1), with_snapshot=False)
    return refresh.refresh_marts(wh)


def compact_vault(spark: SparkSession, data_dir: str, cuts=("2024-11-01 00:00:00", "2024-12-01 00:00:00")) -> DataFrame:
    """Feed a vault in batches, compact it, and describe every table with its files before and after."""
    wh = Warehouse(spark, new_work_root(spark, "compact"))
    wh.load_extracts(data_dir)
    wh.apply_batch(0, None, with_snapshot=True)
    log_df, arrived = read_change_log(spark, data_dir), F.col("ingested_at")
    edges = [F.lit(c).cast("timestamp_ntz") for c in cuts]
    for i in range(len(edges) + 1):
        part = log_df if i == 0 else log_df.filter(arrived >= edges[i - 1])
        part = part if i == len(edges) else part.filter(arrived < edges[i])
        wh.apply_batch(i + 1, wh.stage_changes(part, i + 1), with_snapshot=False)
    before = {t: wh.store.files(t) for t in VAULT_TABLES}
    wh.store.compact()
    files = spark.createDataFrame([(t, n, wh.store.files(t)) for t, n in before.items()], "tbl string, files_before long, files_after long")
    spans = None
    for t in VAULT_TABLES:
        span = wh.vault_table(t).agg(F.min("load_dts").alias("first_load_dts"), F.max("load_dts").alias("last_load_dts")).withColumn("tbl", F.lit(t))
        spans = span if spans is None else spans.unionByName(span)
    return vault_summary(wh).join(spans, "tbl").join(files, "tbl").select(
        "tbl", "row_count", "key_count", "current_count", "first_load_dts", "last_load_dts", "files_before", "files_after")


def export_purchase_analytics(spark: SparkSession, data_dir: str, url: str | None = None,
                              table: str = "PURCHASE_ANALYTICS") -> DataFrame:
    """Append the purchase mart to a database table in batches of 1,000; read it back."""
    from vaultkit.sources.jdbc import export_table
    return export_table(purchase_analytics(spark, data_dir), table, url)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the 21 vault tables and both marts."""
    wh = warehouse(spark, data_dir)
    out = None
    for name in VAULT_TABLES:
        row = wh.vault_table(name).agg(F.count(F.lit(1)).alias("cnt")).select(
            F.lit(name).alias("tbl"), "cnt")
        out = row if out is None else out.unionByName(row)
    for name in ("purchase_analytics", "warehouse_delivery"):
        row = _stored_mart(spark, data_dir, name).agg(F.count(F.lit(1)).alias("cnt")).select(
            F.lit(name).alias("tbl"), "cnt")
        out = out.unionByName(row)
    return out


# ------------------------------------------------------------ stored history

def vault_as_of(spark: SparkSession, data_dir: str, time: str = "2024-12-01 00:00:00") -> DataFrame:
    """The version of every satellite valid at a time; each is also a view, ``<satellite>_as_of``, with all attributes."""
    wh = warehouse(spark, data_dir)
    tables = {n: wh.vault_table(n) for n in VAULT_TABLES}
    for s in SATELLITES:
        lookback.valid_at(tables[s.name].select(*satellite_columns(s)), time).createOrReplaceTempView(f"{s.name}_as_of")
    return lookback.vault_as_of(tables, time)


def sales_vs_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was paid per product against the list price at the time of sale."""
    wh = warehouse(spark, data_dir)
    return lookback.sales_vs_list_price(wh.vault_table("sat_order_item_details"), wh.vault_table("sat_product_details"))


def keys_gone_at_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys that the vault holds as current though no source row carries them any more."""
    wh, out = warehouse(spark, data_dir), None
    for hub in HUBS:
        t = TABLES_BY_NAME[hub.source]
        changes = ch.table_changes(wh.staged_changes(), t)
        events = entity_events(wh.source_rows(t), changes, t, include_deletes=True)
        part = lookback.keys_gone_at_source(wh.vault_table(hub.name), events, wh.current(
            next(s.name for s in SATELLITES if s.source == hub.source)), hub)
        out = part if out is None else out.unionByName(part)
    return out


def shipment_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipment's status changes in order, with the time spent in each status."""
    return lookback.shipment_status_timeline(ch.table_changes(warehouse(spark, data_dir, "changes", {"shipment_status_history"}).staged_changes(), "shipment_status_history"))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that reach each status per day."""
    return lookback.order_status_funnel(ch.table_changes(warehouse(spark, data_dir, "changes", {"order_status_history"}).staged_changes(), "order_status_history"))


def erase_users(spark: SparkSession, data_dir: str, status: str = "inactive") -> DataFrame:
    """Build a vault and erase the personal data of all users with a status; what was in scope for each."""
    wh = Warehouse(spark, new_work_root(spark, "erasure"))
    wh.build(data_dir)
    users = wh.current("sat_user_details").filter(F.col("status") == status)
    return erasure.erase_users(wh, users.select(F.col("hub_user_bk").alias("user_external_id")))


# ---------------------------------------------------------------- reports

def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order mart over order and logistics services; stored by order date."""
    wh, mart = warehouse(spark, data_dir), "order_fulfilment"
    rows = order_reports.order_fulfilment(wh.current("sat_order_details"), wh.current("sat_shipment_details"))
    if wh.marts.built_with(mart) != wh.last_batch():
        wh.marts.publish(mart, wh.marts.write(mart, rows, "order_date", "order_external_id"), wh.last_batch())
    return wh.marts.read(mart, rows.schema, "order_date")


def warehouse_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and volume waiting for dispatch, by warehouse and day."""
    wh = warehouse(spark, data_dir)
    return order_reports.warehouse_backlog(wh.current("sat_shipment_details"), wh.vault_table("lnk_shipment_warehouse"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten others most often bought in the same orders."""
    return order_reports.bought_together(warehouse(spark, data_dir).current("sat_order_item_details"))


def reconcile_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and products on which the purchase mart and the source tables differ."""
    wh = warehouse(spark, data_dir)
    left = {t: rows_left_at_source(wh.source_rows(t), ch.table_changes(wh.staged_changes(), t), TABLES_BY_NAME[t])
            for t in ("orders", "order_items")}
    return order_reports.reconcile_purchases(purchase_analytics(spark, data_dir), left["orders"], left["order_items"])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the change topics that appear, vanish or change their JSON type."""
    apply_conf(spark)
    return drift.schema_drift(read_change_log(spark, data_dir))


def _orders(spark, data_dir):
    return warehouse(spark, data_dir, "source", {"orders"}).source_rows("orders")


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention (months 0-5) and revenue; published as v_cohort_analysis."""
    df = cohorts.cohort_analysis(_orders(spark, data_dir))
    df.createOrReplaceTempView("v_cohort_analysis")
    return df


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per month of first order."""
    return cohorts.cohort_sizes(_orders(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per cohort and month offset 0-5."""
    return cohorts.cohort_activity(_orders(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per cohort within its first six months."""
    return cohorts.cohort_revenue(_orders(spark, data_dir))


def _over_purchases(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(purchase_analytics(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__ or f"{fn.__name__} over the purchase mart."
    return job


def _over_delivery(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(warehouse_delivery(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__ or f"{fn.__name__} over the delivery mart."
    return job


purchases_by_month = _over_purchases(dashboards.purchases_by_month)
top_products = _over_purchases(dashboards.top_products)
category_share = _over_purchases(dashboards.category_share)
top_suppliers = _over_purchases(dashboards.top_suppliers)
avg_price_by_category = _over_purchases(dashboards.avg_price_by_category)
orders_by_warehouse_day = _over_delivery(dashboards.orders_by_warehouse_day)
processing_time_trend = _over_delivery(dashboards.processing_time_trend)
delayed_share = _over_delivery(dashboards.delayed_share)
volume_by_warehouse = _over_delivery(dashboards.volume_by_warehouse)
processing_time_by_day = _over_delivery(dashboards.processing_time_by_day)
top_customer_days = _over_delivery(dashboards.top_customer_days)


# -------------------------------------------------------------- integrity

def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose reference matches no known parent, for the nine foreign keys."""
    wh = warehouse(spark, data_dir, "changes")
    return integrity.check_foreign_keys(_rows_by_table(wh), wh.staged_changes())


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows that logged parent deletes remove through cascading keys."""
    wh = warehouse(spark, data_dir, "changes")
    return integrity.delete_cascade(_rows_by_table(wh), wh.staged_changes())


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged deletes of still-referenced products, warehouses or pickup points."""
    wh = warehouse(spark, data_dir, "changes")
    return integrity.delete_restrict(_rows_by_table(wh), wh.staged_changes())


def update_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child references rewritten after a parent's business key was renamed."""
    wh = warehouse(spark, data_dir, "changes")
    return integrity.update_cascade(_rows_by_table(wh), wh.staged_changes())
