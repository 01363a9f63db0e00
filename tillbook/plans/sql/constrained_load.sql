-- The rows of each table by the first rule they break.
WITH named AS (
    SELECT *,
        CASE
            WHEN cliente_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY cliente_id) > 1 THEN 'duplicate_key'
            WHEN nombre IS NULL THEN 'null_value'
            WHEN length(nombre) > 100 OR length(email) > 100 THEN 'too_long'
            ELSE 'accepted'
        END AS outcome
    FROM (SELECT *, count(*) AS copies FROM clientes GROUP BY ALL)
), customers AS (
    SELECT * REPLACE (
        CASE WHEN outcome = 'accepted' AND count(email) OVER (PARTITION BY email, outcome) > 1
            THEN 'duplicate_email' ELSE outcome
        END AS outcome
    )
    FROM named
), products AS (
    SELECT *,
        CASE
            WHEN producto_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY producto_id) > 1 THEN 'duplicate_key'
            WHEN nombre IS NULL OR precio IS NULL THEN 'null_value'
            WHEN length(nombre) > 100 OR length(categoria) > 50 THEN 'too_long'
            ELSE 'accepted'
        END AS outcome
    FROM (SELECT *, count(*) AS copies FROM productos GROUP BY ALL)
), sales AS (
    SELECT *,
        CASE
            WHEN venta_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY venta_id) > 1 THEN 'duplicate_key'
            WHEN fecha IS NULL OR cantidad IS NULL OR monto_total IS NULL THEN 'null_value'
            WHEN cliente_id IS NOT NULL
                AND cliente_id NOT IN (SELECT cliente_id FROM customers c WHERE c.outcome = 'accepted')
                THEN 'orphan'
            WHEN producto_id IS NOT NULL
                AND producto_id NOT IN (SELECT producto_id FROM products p WHERE p.outcome = 'accepted')
                THEN 'orphan'
            ELSE 'accepted'
        END AS outcome
    FROM (SELECT *, count(*) AS copies FROM ventas GROUP BY ALL)
), classified AS (
    SELECT 'ventas' AS table_name, outcome, copies, coalesce(monto_total, 0) AS amount FROM sales
    UNION ALL SELECT 'clientes', outcome, copies, NULL FROM customers
    UNION ALL SELECT 'productos', outcome, copies, NULL FROM products
), counted AS (
    SELECT table_name, outcome, 1 AS n, amount FROM classified
    UNION ALL SELECT table_name, 'copy', copies - 1, amount FROM classified WHERE copies > 1
)
SELECT table_name, outcome, sum(n)::BIGINT AS row_count, sum(n * amount) AS total
FROM counted
GROUP BY ALL
