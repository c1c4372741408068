-- uses: tree_nodes, leaves_reached, verdicts
SELECT leaf.model_name, leaf.tree_id, leaf.node AS leaf_node, count(r.cuenta) AS n_accounts,
    count(label) AS n_labelled, count(*) FILTER (label = 1) AS n_positive,
    avg(label) AS positive_rate,
    count(r.cuenta) / nullif(sum(count(r.cuenta)) OVER (PARTITION BY leaf.tree_id), 0)
        AS account_share,
    any_value(leaf.cover / root.cover) AS cover_share
FROM tree_nodes leaf
JOIN tree_nodes root ON root.tree_id = leaf.tree_id AND root.node = 0
LEFT JOIN leaves_reached r ON r.tree_id = leaf.tree_id AND r.leaf_node = leaf.node
LEFT JOIN verdicts v ON v.cuenta = r.cuenta
WHERE leaf.left_node IS NULL
GROUP BY leaf.model_name, leaf.tree_id, leaf.node
