WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE (visit_seq))::DOUBLE FROM visits)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT * FROM {description_of_cells}
