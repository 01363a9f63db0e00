-- Purchases, refunds and running total per customer and month.
WITH months AS (
    SELECT cliente_id, date_trunc('month', fecha)::DATE AS month_start, cliente, count(*) AS sale_count,
        coalesce(sum(monto_total) FILTER (monto_total > 0), 0) AS purchases,
        coalesce(sum(monto_total) FILTER (monto_total < 0), 0) AS refunds
    FROM ventas
    JOIN (SELECT cliente_id, min(nombre) AS cliente FROM clientes GROUP BY cliente_id) USING (cliente_id)
    WHERE fecha IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(purchases + refunds) OVER (PARTITION BY cliente_id ORDER BY month_start) AS running_total
FROM months
