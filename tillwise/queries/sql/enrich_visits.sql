-- Events cut a history into spells. A counter is the days since its spell's first visit, or since day 0.
WITH spells AS (
    SELECT *,
           count(*) FILTER (incidencia_compra = 1) OVER earlier AS purchases,
           count(*) FILTER (compra_promo = 1) OVER earlier AS promotions,
           count(*) FILTER (incidencia_compra = 1 AND compra_promo = 0) OVER earlier AS full_prices,
           dia_visita - coalesce(max(dia_visita) OVER earlier, 0) AS dias_ult_visita
    FROM {priced_visits}
    WINDOW earlier AS (PARTITION BY id ORDER BY dia_visita, visit_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (purchases, promotions, full_prices),
       dia_visita - if(purchases = 0, 0, min(dia_visita) OVER (PARTITION BY id, purchases)) AS dias_ult_compra,
       dia_visita - if(promotions = 0, 0, min(dia_visita) OVER (PARTITION BY id, promotions)) AS dias_ult_promo,
       dia_visita - if(full_prices = 0, 0, min(dia_visita) OVER (PARTITION BY id, full_prices)) AS dias_ult_compra_full
FROM spells
