-- uses: valid_scores, master_dataset
SELECT screener,
    (row_number() OVER (PARTITION BY screener ORDER BY score DESC, cuenta))::INTEGER AS queue_rank,
    cuenta, scored_on, score, n_transactions, total_credit, total_debit, last_tx_date
FROM (FROM valid_scores QUALIFY scored_on = max(scored_on) OVER (PARTITION BY screener)) s
JOIN master_dataset USING (cuenta)
WHERE NOT EXISTS (
    FROM account_labels l WHERE l.cuenta = s.cuenta AND is_mule AND decided_on <= scored_on
)
QUALIFY queue_rank <= 100
