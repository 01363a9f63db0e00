-- Sales five times above or below their product's lower median unit amount.
WITH units AS (
    SELECT *, (((monto_total * 200)::HUGEINT + cantidad) // (2 * cantidad::BIGINT) * 0.01)::DECIMAL(12, 2)
        AS unit_amount
    FROM ventas
    WHERE cantidad > 0 AND monto_total > 0
), medians AS (
    SELECT producto_id, list(unit_amount ORDER BY unit_amount)[(count(*) + 1) // 2] AS median_unit
    FROM units
    GROUP BY producto_id
)
SELECT *,
    CASE WHEN unit_amount >= 5 * median_unit THEN 'high' WHEN 5 * unit_amount <= median_unit THEN 'low' END
        AS direction
FROM units JOIN medians USING (producto_id)
WHERE median_unit > 0 AND direction IS NOT NULL
