"""Cohort retention and revenue by month of first order.

A user's cohort is the month of their earliest dated order; an order's period
is its month's distance from the cohort month. Only periods 0 to 5 count.
Users are grouped with hash aggregates and the orders meet their user's first
month through a join (adaptive execution splits a very busy account's rows),
never through a window that would hold one user's orders in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.calendar import month_offset, month_start, round_ratio

PERIODS = tuple(range(6))


def dated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_date").isNotNull())


def _first_months(orders: DataFrame) -> DataFrame:
    return (dated_orders(orders).groupBy("user_external_id")
            .agg(month_start(F.min("order_date")).alias("cohort_month")))


def orders_with_period(orders: DataFrame) -> DataFrame:
    revenue = (F.coalesce(F.col("subtotal"), F.lit(0)) + F.coalesce(F.col("tax_amount"), F.lit(0))
               + F.coalesce(F.col("shipping_cost"), F.lit(0))
               - F.coalesce(F.col("discount_amount"), F.lit(0)))
    return (dated_orders(orders).select("user_external_id", "order_date", revenue.alias("revenue"))
            .join(_first_months(orders), "user_external_id")
            .withColumn("period_number", month_offset(month_start(F.col("order_date")),
                                                      F.col("cohort_month"))))


def cohort_sizes(orders: DataFrame) -> DataFrame:
    return (_first_months(orders).groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("cohort_size")))


def cohort_activity(orders: DataFrame) -> DataFrame:
    within = orders_with_period(orders).filter(F.col("period_number").between(0, 5))
    return (within.select("cohort_month", "period_number", "user_external_id").distinct()
            .groupBy("cohort_month", "period_number")
            .agg(F.count(F.lit(1)).alias("active_users"))
            .select("cohort_month", F.col("period_number").cast("int"), "active_users"))


def cohort_revenue(orders: DataFrame) -> DataFrame:
    within = orders_with_period(orders).filter(F.col("period_number").between(0, 5))
    return (within.groupBy("cohort_month")
            .agg(F.sum("revenue").cast("decimal(18,2)").alias("total_cohort_revenue")))


def cohort_analysis(orders: DataFrame) -> DataFrame:
    """Retention percentages for months 0-5, cohort revenue and revenue per customer, by cohort month."""
    sizes = cohort_sizes(orders)
    active = (cohort_activity(orders).groupBy("cohort_month").pivot("period_number", list(PERIODS))
              .agg(F.max("active_users")))
    table = (sizes.join(active, "cohort_month", "left")
             .join(cohort_revenue(orders), "cohort_month", "left"))
    pct = [F.coalesce(round_ratio(F.col(str(k)) * 100, F.col("cohort_size"), "decimal(5,2)"),
                      F.lit(0).cast("decimal(5,2)")).alias(f"period_{k}_pct") for k in PERIODS]
    total = F.coalesce(F.col("total_cohort_revenue"), F.lit(0)).cast("decimal(18,2)")
    return table.select(
        "cohort_month", F.col("cohort_size").cast("bigint"), *pct,
        total.alias("total_cohort_revenue"),
        round_ratio(total, F.col("cohort_size")).alias("avg_revenue_per_customer")
    ).orderBy("cohort_month")
