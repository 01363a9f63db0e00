-- Scores from the number of customers who are strictly worse.
WITH buyers AS (
    SELECT cliente_id, ((SELECT max(fecha) FROM ventas) - max(fecha))::INT AS recency_days,
        count(DISTINCT fecha) AS frequency, coalesce(sum(monto_total), 0) AS monetary
    FROM ventas
    WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL
    GROUP BY cliente_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
