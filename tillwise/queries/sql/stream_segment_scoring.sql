SELECT * EXCLUDE (endpoint, id_marca, ultima_marca_comprada, id_marca_mode)
FROM {segmented_requests}
WHERE endpoint = 'segment'
