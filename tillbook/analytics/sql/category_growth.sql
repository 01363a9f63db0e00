-- Monthly revenue per category against one and twelve months earlier.
WITH months AS (
    SELECT categoria, date_trunc('month', fecha)::DATE AS month_start, coalesce(sum(monto_total), 0) AS total
    FROM ventas JOIN productos USING (producto_id)
    WHERE fecha IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, m.total AS previous_month, y.total AS previous_year,
    (this.total - m.total)::DOUBLE / nullif(abs(m.total), 0)::DOUBLE AS month_growth,
    (this.total - y.total)::DOUBLE / nullif(abs(y.total), 0)::DOUBLE AS year_growth
FROM months this
LEFT JOIN months m
    ON m.categoria IS NOT DISTINCT FROM this.categoria AND m.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.categoria IS NOT DISTINCT FROM this.categoria AND y.month_start = this.month_start - INTERVAL 1 YEAR
