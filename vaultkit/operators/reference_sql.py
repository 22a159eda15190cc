"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each query reads the data folder's tables registered as views under their own
names. The SQL is kept in ``vaultkit/sql``; the cohort queries stand on the
typed orders query as a common table expression.
"""

from __future__ import annotations

from importlib import resources

from vaultkit.model import EXTRACT_TABLES, EXTRACT_TIME


def _read(name: str) -> str:
    return resources.files("vaultkit").joinpath("sql", name).read_text()


def ingest_sql(table: str) -> str:
    return _read(f"ingest_{table}.sql")


COHORT_SELECTS = {
    "cohort_sizes": "SELECT cohort_month, cohort_size FROM sizes",
    "cohort_activity": "SELECT cohort_month, period_number, active_users FROM activity",
    "cohort_revenue": "SELECT cohort_month, total_cohort_revenue FROM revenue",
    "cohort_analysis": (
        "SELECT cohort_month, cohort_size, period_0_pct, period_1_pct, period_2_pct, "
        "period_3_pct, period_4_pct, period_5_pct, "
        "CAST(total_cohort_revenue AS DECIMAL(18,2)) AS total_cohort_revenue, "
        "CAST(sign(CAST(total_cohort_revenue * 100 AS HUGEINT)) * "
        "((2 * abs(CAST(total_cohort_revenue * 100 AS HUGEINT)) + cohort_size) // (2 * cohort_size))"
        " / 100.0 AS DECIMAL(18,2)) AS avg_revenue_per_customer FROM matrix"),
}


def cohort_sql(name: str) -> str:
    body = _read("cohorts.sql")
    typed = ingest_sql("orders")
    return f"WITH orders_typed AS (\n{typed}\n)\nSELECT * FROM (\n{body}\n{COHORT_SELECTS[name]}\n)"


def snapshot_events_sql() -> str:
    """Every ingested row as a snapshot event, built on the typed ingest queries."""
    parts = []
    for t in EXTRACT_TABLES:
        bkey = t.change_key or "NULL"
        parts.append(f"SELECT '{t.name}' AS table_name, {t.serial} AS row_id, "
                     f"CAST({bkey} AS VARCHAR) AS business_key, 'r' AS op, "
                     f"TIMESTAMP '{EXTRACT_TIME}' AS source_ts, CAST(-1 AS BIGINT) AS seq "
                     f"FROM (\n{ingest_sql(t.name)}\n)")
    return "\nUNION ALL\n".join(parts)


def load_counts_sql() -> str:
    """Lines read, accepted, rejected and written per extract, from the ingest queries."""
    parts = []
    for t in EXTRACT_TABLES:
        q = ingest_sql(t.name)
        head, tail = q.split(")\nSELECT", 1)
        accepted = head + ")\nSELECT count(*) FROM accepted"
        parts.append(
            f"SELECT '{t.extract_name}' AS table_name, "
            f"(SELECT count(*) FROM {t.extract_name}) AS lines_read, "
            f"({accepted}) AS accepted, "
            f"(SELECT count(*) FROM {t.extract_name}) - ({accepted}) AS rejected, "
            f"(SELECT count(*) FROM (\n{q}\n)) AS written")
    return "\nUNION ALL\n".join(parts)


def all_reference_sql() -> dict[str, str]:
    out = {f"ingest_{t.name}": ingest_sql(t.name) for t in EXTRACT_TABLES}
    out.update({name: cohort_sql(name) for name in COHORT_SELECTS})
    out["check_keys"] = _read("check_keys.sql")
    out["snapshot_events"] = snapshot_events_sql()
    out["extract_rejects"] = _read("extract_rejects.sql")
    out["load_all_extracts"] = load_counts_sql()
    return out
