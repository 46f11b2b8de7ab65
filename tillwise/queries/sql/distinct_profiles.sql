SELECT min(COLUMNS(* EXCLUDE (signature))), count(*) AS n_customers
FROM (
    SELECT *, list_transform([*COLUMNS(*)], lambda cell: round(cell, 8)) AS signature FROM {export_blind_profiles}
)
GROUP BY signature
