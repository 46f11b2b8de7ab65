WITH numbers AS (
    SELECT visit_seq, edad::DOUBLE AS edad, ingreso_anual::DOUBLE AS ingreso_anual, COLUMNS('^precio_marca_') FROM visits
), known AS (
    SELECT visit_seq, if(isfinite(COLUMNS(* EXCLUDE (visit_seq))), COLUMNS(* EXCLUDE (visit_seq)), NULL) FROM numbers
)
SELECT visit_seq, coalesce(COLUMNS(* EXCLUDE (visit_seq)), median(COLUMNS(* EXCLUDE (visit_seq))) OVER ()) FROM known
