-- The rows that the enclosing statement names cases, each with the estimate of the trees that its model_version
-- and cluster_no name. Every tree is walked from its root.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS case_no, * FROM cases
), inputs AS MATERIALIZED (
    SELECT case_no, feature, coalesce(value, fill_value) AS value
    FROM (SELECT case_no, cluster_no, COLUMNS(* EXCLUDE (case_no, cluster_no))::DOUBLE FROM numbered)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (case_no, cluster_no))))
    JOIN price_features USING (cluster_no, feature)
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(nodes))) AS node_no, unnest(nodes) AS node FROM price_trees
), walk AS (
    SELECT case_no, tree_id, nodes[1] AS node FROM numbered JOIN price_trees USING (model_version, cluster_no)
    UNION ALL
    SELECT walk.case_no, walk.tree_id, child.node
    FROM walk
    LEFT JOIN inputs ON inputs.case_no = walk.case_no AND inputs.feature = walk.node.feature
    LEFT JOIN tree_nodes child ON child.tree_id = walk.tree_id
        AND child.node_no = if(value <= walk.node.threshold, walk.node.left_node, walk.node.right_node)
    WHERE walk.node.feature IS NOT NULL
), sums AS (
    SELECT case_no, sum(node.leaf_value ORDER BY tree_id) AS estimate
    FROM walk
    WHERE node.feature IS NULL
    GROUP BY case_no
)
SELECT * EXCLUDE (case_no) FROM numbered LEFT JOIN sums USING (case_no)
