-- Revenue on every day of the detected period, with moving sums.
WITH report AS (
    SELECT v.*, c.nombre AS cliente, p.nombre AS producto
    FROM ventas v
    JOIN clientes c ON c.cliente_id = v.cliente_id
    JOIN productos p ON p.producto_id = v.producto_id
    WHERE v.fecha IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha FROM ventas
), days AS (
    SELECT fecha, coalesce(sum(monto_total), 0) AS total, count(cliente_id) AS total_registros
    FROM calendar LEFT JOIN report USING (fecha)
    GROUP BY fecha
)
SELECT *,
    sum(total) OVER (ORDER BY fecha ROWS 6 PRECEDING) AS total_7d,
    sum(total) OVER (PARTITION BY year(fecha) ORDER BY fecha) AS year_to_date
FROM days
