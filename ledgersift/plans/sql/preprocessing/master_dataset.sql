-- uses: clean_accounts, account_aggregates
SELECT a.*,
    coalesce(COLUMNS('^(n_transactions|n_credits|n_debits|total_.*|gross_volume)$'), 0) AS '\0',
    mean_abs_amount, max_abs_amount, first_tx_date, last_tx_date,
    coalesce(COLUMNS('^(n_unique_descriptions|net_flow)$'), 0) AS '\0',
    tx_window_days, days_since_last_tx,
    coalesce(COLUMNS('^n_tx_.*'), 0) AS '\0'
FROM clean_accounts a
LEFT JOIN account_aggregates g ON g.cuenta = a.cuenta
