WITH fields AS (
    SELECT line_id, field_no,
           regexp_replace(trim(parts[field_no], ' ' || chr(9) || chr(13)), '^"(.*)"$', '\1') AS field,
           field IN ('', 'NA', 'NaN', 'null') AS is_missing
    FROM (SELECT line_id, string_split(line_text, ',') AS parts FROM visit_lines WHERE line_no != 1),
         range(1, 25) AS numbers(field_no)
    WHERE len(parts) = 24
), accepted AS (
    SELECT line_id,
           list(CASE WHEN is_missing THEN NULL WHEN field_no BETWEEN 8 AND 12 THEN field
                     ELSE split_part(field, '.', 1) END ORDER BY field_no) AS f
    FROM fields
    GROUP BY line_id
    HAVING bool_and(is_missing OR CASE
        WHEN field_no BETWEEN 8 AND 12 THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
        WHEN NOT regexp_full_match(field, '-?[0-9]+(\.0+)?') THEN false
        WHEN field_no IN (1, 22) THEN try_cast(split_part(field, '.', 1) AS BIGINT) IS NOT NULL
        ELSE try_cast(split_part(field, '.', 1) AS INT) IS NOT NULL
    END)
)
SELECT line_id AS visit_seq, f[1]::BIGINT AS id, f[2]::INT AS dia_visita, f[3]::INT AS incidencia_compra,
       f[4]::INT AS id_marca, f[5]::INT AS cantidad,
       f[6]::INT AS ultima_marca_comprada, f[7]::INT AS ultima_cantidad_comprada,
       f[8]::DOUBLE AS precio_marca_1, f[9]::DOUBLE AS precio_marca_2, f[10]::DOUBLE AS precio_marca_3,
       f[11]::DOUBLE AS precio_marca_4, f[12]::DOUBLE AS precio_marca_5,
       f[13]::INT AS promo_marca_1, f[14]::INT AS promo_marca_2, f[15]::INT AS promo_marca_3,
       f[16]::INT AS promo_marca_4, f[17]::INT AS promo_marca_5,
       f[18]::INT AS genero, f[19]::INT AS estado_civil, f[20]::INT AS edad, f[21]::INT AS nivel_educacion,
       f[22]::BIGINT AS ingreso_anual, f[23]::INT AS ocupacion, f[24]::INT AS tamanio_ciudad
FROM accepted
