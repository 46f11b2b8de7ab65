SELECT id_marca, sum(cantidad)::BIGINT AS units,
       100 * sum(cantidad) / nullif(sum(sum(cantidad)) OVER (), 0) AS share_pct
FROM {valid_visits}
WHERE incidencia_compra = 1
GROUP BY id_marca
