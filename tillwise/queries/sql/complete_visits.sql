SELECT * FROM {enrich_visits}
WHERE list_count([genero, estado_civil, edad, nivel_educacion, ingreso_anual, ocupacion]) = 6
