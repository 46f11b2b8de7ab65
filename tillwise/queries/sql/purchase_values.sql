SELECT * FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM {purchase_profile})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
