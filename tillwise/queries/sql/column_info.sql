-- NaN is matched as text: DuckDB folds numeric tests with Parquet statistics, which leave NaN out.
WITH profiles AS {purchase_profile}, visit_facts AS (
    SELECT struct_pack(data_type := typeof(min(COLUMNS(*))), n_rows := count(*),
                       n_present := count(nullif(COLUMNS(*)::VARCHAR, 'nan'))) AS "\0"
    FROM visits
), profile_facts AS (
    SELECT struct_pack(data_type := typeof(min(COLUMNS(*))), n_rows := count(*),
                       n_present := count(nullif(COLUMNS(*)::VARCHAR, 'nan'))) AS "\0"
    FROM profiles
)
SELECT dataset, column_name, replace(lower(facts.data_type), 'integer', 'int') AS data_type,
       facts.n_rows, facts.n_present
FROM (
    SELECT 'visits' AS dataset, * FROM visit_facts UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'profiles', * FROM profile_facts UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
)
