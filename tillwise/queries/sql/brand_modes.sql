SELECT *, (count(*) OVER (PARTITION BY id))::INT AS n_tied
FROM (
    SELECT id, id_marca, count(*) AS n_purchases FROM {complete_purchases} GROUP BY id, id_marca
    QUALIFY rank() OVER (PARTITION BY id ORDER BY count(*) DESC) = 1
)
