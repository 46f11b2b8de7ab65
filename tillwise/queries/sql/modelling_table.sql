SELECT visit_seq, customers.*, incidencia_compra, id_marca, cantidad,
       COLUMNS('^(ultima|precio_marca|promo_marca)_'), compra_promo, precio_compra
FROM {assign_segments} customers JOIN {priced_visits} USING (id)
