-- Each account's way through each stored tree.
-- uses: master_dataset, master_values, tree_nodes
WITH RECURSIVE walk AS (
    SELECT cuenta, tree_id, 0 AS node, '0' AS path, 0 AS depth, 0 AS n_null_tests
    FROM master_dataset, model_trees
    WHERE cuenta IS NOT NULL
    UNION ALL
    SELECT cuenta, tree_id,
        if(coalesce(value <= threshold, null_left), left_node, right_node) AS child,
        path || '>' || child, depth + 1, n_null_tests + (value IS NULL)::INTEGER
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN master_values USING (cuenta, feature)
)
SELECT model_name, cuenta, tree_id, node AS leaf_node, leaf_value, path, depth, n_null_tests
FROM walk JOIN tree_nodes USING (tree_id, node)
WHERE left_node IS NULL
