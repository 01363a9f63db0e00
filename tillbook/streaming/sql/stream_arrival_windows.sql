-- The distinct arriving sales by hour of receipt.
SELECT date_trunc('hour', recibido) AS window_start, count(*) AS sale_rows,
    coalesce(sum(monto_total), 0) AS total,
    count(*) FILTER (fecha < recibido::DATE - 7) AS late_rows,
    count(*) FILTER (fecha > recibido::DATE) AS future_rows
FROM (SELECT DISTINCT * FROM ventas_entrantes)
GROUP BY 1
