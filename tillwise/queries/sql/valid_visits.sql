SELECT * FROM visits
WHERE id IS NOT NULL AND dia_visita IS NOT NULL
  AND incidencia_compra IN (0, 1) AND id_marca BETWEEN 0 AND 5 AND cantidad >= 0
