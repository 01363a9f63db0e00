-- Revenue per day and category of the last version of each arriving sale.
WITH winners AS (
    SELECT * FROM ventas_entrantes
    WHERE venta_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
)
SELECT fecha, categoria, count(*) AS sale_count,
    coalesce(sum(monto_total), 0) AS total, coalesce(sum(cantidad), 0)::BIGINT AS units
FROM winners JOIN productos USING (producto_id)
WHERE fecha IS NOT NULL
GROUP BY ALL
