-- What becomes of the sales in the report, by month and reason.
WITH matches AS (
    SELECT *,
        (SELECT count(*) FROM clientes c WHERE c.cliente_id = v.cliente_id) AS customers,
        (SELECT count(*) FROM productos p WHERE p.producto_id = v.producto_id) AS products
    FROM ventas v
), weighted AS (
    SELECT *, CASE WHEN fecha IS NULL THEN 0 ELSE customers * products END AS times FROM matches
)
SELECT date_trunc('month', fecha)::DATE AS month_start,
    CASE
        WHEN fecha IS NULL THEN 'no_date'
        WHEN customers = 0 THEN 'no_customer'
        WHEN products = 0 THEN 'no_product'
        WHEN times > 1 THEN 'multiplied'
        ELSE 'reported'
    END AS reason,
    count(*) AS sale_count, coalesce(sum(monto_total), 0) AS billed,
    sum(times)::BIGINT AS report_rows, coalesce(sum(monto_total * times), 0) AS reported
FROM weighted
GROUP BY 1, 2
