SELECT visit_seq, id, dia_visita, precio_compra, total_dia, compra_promo, COLUMNS('^dias_ult_') FROM {enrich_visits}
