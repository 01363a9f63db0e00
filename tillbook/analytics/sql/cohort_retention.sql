-- Active customers and revenue by first month and months since.
WITH sales AS (
    SELECT *, date_trunc('month', min(fecha) OVER (PARTITION BY cliente_id))::DATE AS cohort_month
    FROM ventas
    WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT cliente_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, fecha)::INT AS months_since, cohort_size,
    count(DISTINCT cliente_id) AS active_customers, count(DISTINCT cliente_id) / cohort_size AS retention,
    coalesce(sum(monto_total), 0) AS total
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
