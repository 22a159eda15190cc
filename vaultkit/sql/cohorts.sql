-- Cohort reference queries over the typed orders (a view named orders_typed).
-- Shared CTEs: dated orders with revenue, each user's first month, each order's month offset.
WITH o AS (
    SELECT user_external_id, order_date,
           coalesce(subtotal, 0) + coalesce(tax_amount, 0) + coalesce(shipping_cost, 0)
             - coalesce(discount_amount, 0) AS revenue
    FROM orders_typed WHERE order_date IS NOT NULL
), f AS (
    SELECT user_external_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
    FROM o GROUP BY user_external_id
), p AS (
    SELECT o.user_external_id, o.revenue, f.cohort_month,
           (year(o.order_date) - year(f.cohort_month)) * 12
             + (month(o.order_date) - month(f.cohort_month)) AS period_number
    FROM o JOIN f USING (user_external_id)
), sizes AS (
    SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM f GROUP BY cohort_month
), activity AS (
    SELECT cohort_month, CAST(period_number AS INTEGER) AS period_number,
           CAST(count(DISTINCT user_external_id) AS BIGINT) AS active_users
    FROM p WHERE period_number BETWEEN 0 AND 5 GROUP BY 1, 2
), revenue AS (
    SELECT cohort_month, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_cohort_revenue
    FROM p WHERE period_number BETWEEN 0 AND 5 GROUP BY 1
), matrix AS (
    SELECT s.cohort_month, s.cohort_size,
           CAST(((20000 * coalesce((SELECT active_users FROM activity a WHERE a.cohort_month = s.cohort_month AND a.period_number = 0), 0) + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS DECIMAL(5,2)) AS period_0_pct,
           CAST(((20000 * coalesce((SELECT active_users FROM activity a WHERE a.cohort_month = s.cohort_month AND a.period_number = 1), 0) + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS DECIMAL(5,2)) AS period_1_pct,
           CAST(((20000 * coalesce((SELECT active_users FROM activity a WHERE a.cohort_month = s.cohort_month AND a.period_number = 2), 0) + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS DECIMAL(5,2)) AS period_2_pct,
           CAST(((20000 * coalesce((SELECT active_users FROM activity a WHERE a.cohort_month = s.cohort_month AND a.period_number = 3), 0) + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS DECIMAL(5,2)) AS period_3_pct,
           CAST(((20000 * coalesce((SELECT active_users FROM activity a WHERE a.cohort_month = s.cohort_month AND a.period_number = 4), 0) + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS DECIMAL(5,2)) AS period_4_pct,
           CAST(((20000 * coalesce((SELECT active_users FROM activity a WHERE a.cohort_month = s.cohort_month AND a.period_number = 5), 0) + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS DECIMAL(5,2)) AS period_5_pct,
           coalesce(r.total_cohort_revenue, 0) AS total_cohort_revenue
    FROM sizes s LEFT JOIN revenue r USING (cohort_month)
)
