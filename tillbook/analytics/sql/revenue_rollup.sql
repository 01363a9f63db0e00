-- Figures by month, year and all time, per category and overall.
WITH report AS (
    SELECT v.*, c.nombre AS cliente, p.nombre AS producto, p.categoria
    FROM ventas v
    JOIN clientes c ON c.cliente_id = v.cliente_id
    JOIN productos p ON p.producto_id = v.producto_id
    WHERE v.fecha IS NOT NULL
), levels AS (
    SELECT 'month' AS period_level, date_trunc('month', fecha)::DATE AS period_start, * FROM report
    UNION ALL SELECT 'year', date_trunc('year', fecha)::DATE, * FROM report
    UNION ALL SELECT 'all', NULL, * FROM report
), scopes AS (
    SELECT false AS all_categories, * FROM levels
    UNION ALL SELECT true, * REPLACE (NULL AS categoria) FROM levels
)
SELECT period_level, period_start, all_categories, categoria,
    coalesce(sum(monto_total), 0) AS total, coalesce(sum(cantidad), 0)::BIGINT AS units,
    count(*) AS total_registros, count(DISTINCT cliente_id) AS buyers
FROM scopes
GROUP BY ALL
