-- Every value that a numeric drift test looks at. A null period marks the baseline.
-- uses: clean_transactions, early_life_features, valid_scores
SELECT 'postings' AS source, feature, fecoper AS day,
    if(fecoper < DATE '2025-01-01', NULL, date_trunc('month', fecoper)::DATE) AS period, value
FROM (
    SELECT fecoper, abs(efecbruto) AS abs_amount, signed_amount,
        (fecvalor - fecoper)::DOUBLE AS value_lag
    FROM clean_transactions
) UNPIVOT INCLUDE NULLS (value FOR feature IN (abs_amount, signed_amount, value_lag))
UNION ALL
SELECT 'accounts', feature, start_date,
    if(start_date < DATE '2025-01-01', NULL, date_trunc('quarter', start_date)::DATE), value
FROM (SELECT start_date, COLUMNS(* EXCLUDE (cuenta, start_date))::DOUBLE FROM early_life_features)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (start_date))))
UNION ALL
SELECT 'scores', screener, scored_on, scored_on, score FROM valid_scores
UNION ALL
SELECT 'scores', screener, scored_on, NULL, score
FROM valid_scores
QUALIFY scored_on = min(scored_on) OVER (PARTITION BY screener)
