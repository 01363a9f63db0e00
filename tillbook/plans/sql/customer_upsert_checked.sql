-- The outcome of merging the last version of each arriving customer.
WITH candidates AS (
    SELECT * FROM clientes_entrantes
    WHERE cliente_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
), checked AS (
    SELECT *,
        CASE
            WHEN nombre IS NULL OR length(nombre) > 100 OR length(email) > 100 THEN 'invalid'
            WHEN EXISTS (
                FROM clientes s WHERE s.email = c.email AND s.cliente_id IS DISTINCT FROM c.cliente_id
            ) THEN 'email_taken'
        END AS refusal
    FROM candidates c
)
SELECT cliente_id, nombre, email, direccion,
    CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN email IS NOT NULL AND row_number() OVER claims > 1 THEN 'email_clash'
        WHEN cliente_id IN (SELECT cliente_id FROM clientes) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM checked
WINDOW claims AS (PARTITION BY email, refusal ORDER BY recibido, lote_id, fila)
