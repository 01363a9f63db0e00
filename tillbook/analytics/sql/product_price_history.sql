-- The versions of each list price.
WITH prices AS (
    SELECT producto_id, max(precio) AS precio, NULL::TIMESTAMP AS valid_from
    FROM productos
    WHERE producto_id IS NOT NULL AND precio IS NOT NULL
    GROUP BY producto_id
    UNION ALL
    SELECT producto_id, precio, recibido
    FROM productos_entrantes
    WHERE producto_id IS NOT NULL AND precio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY producto_id, recibido ORDER BY lote_id DESC, fila DESC) = 1
), changes AS (
    SELECT * FROM prices
    QUALIFY precio IS DISTINCT FROM lag(precio) OVER (PARTITION BY producto_id ORDER BY valid_from NULLS FIRST)
)
SELECT producto_id, (row_number() OVER history)::INT AS version_no, precio, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY producto_id ORDER BY valid_from NULLS FIRST)
