-- Sales that name an unknown customer or product.
WITH flagged AS (
    SELECT *,
        cliente_id IS NOT NULL AND NOT EXISTS (FROM clientes c WHERE c.cliente_id = v.cliente_id)
            AS unknown_customer,
        producto_id IS NOT NULL AND NOT EXISTS (FROM productos p WHERE p.producto_id = v.producto_id)
            AS unknown_product
    FROM ventas v
)
SELECT * FROM flagged WHERE unknown_customer OR unknown_product
