-- The stored trees, one row per node.
SELECT tree_id, model_name, unnest(nodes, recursive := true) FROM model_trees
