WITH splits AS (
    SELECT cluster_no, tree_id, unnest(nodes, recursive := true) FROM price_trees WHERE model_version = 2
), counts AS (
    SELECT cluster_no AS cluster, feature, count(tree_id) AS importance
    FROM price_features LEFT JOIN splits USING (cluster_no, feature)
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INT AS rank_no, (sum(importance) OVER ranking)::BIGINT AS cum_importance,
       cum_importance / nullif(sum(importance) OVER (PARTITION BY cluster), 0) AS cum_share,
       coalesce(cum_share < 0.85, false) AS selected
FROM counts
WINDOW ranking AS (PARTITION BY cluster ORDER BY importance DESC, feature)
