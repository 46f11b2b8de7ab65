SELECT * FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM {customer_profile})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
