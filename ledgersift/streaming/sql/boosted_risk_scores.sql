-- uses: master_dataset, score_stored_trees
SELECT cuenta, n_transactions, risk_score
FROM master_dataset JOIN score_stored_trees USING (cuenta)
WHERE model_name = 'boosted'
