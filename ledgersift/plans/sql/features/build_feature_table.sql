-- uses: verdicts, kyc_features, device_features, behaviour_features, recency_features, inter_arrival, burstiness, rolling_features
WITH peaks AS (
    SELECT cuenta, max(n_7d) AS n_7d, max(credit_30d) AS credit_30d
    FROM rolling_features
    GROUP BY cuenta
)
SELECT cuenta, label, age_band, born_elsewhere, lives_elsewhere, n_missing, profession,
    stated_income, device_missing, n_device_accounts,
    coalesce(n_transactions, 0) AS n_transactions, coalesce(active_days, 0) AS active_days,
    debit_credit_ratio, sd_amount, share_bizum, share_transfer, days_since_credit,
    days_since_debit, mean_gap, b.burstiness,
    coalesce(n_7d, 0) AS peak_n_7d, coalesce(credit_30d, 0) AS peak_credit_30d
FROM kyc_features
JOIN device_features USING (cuenta)
JOIN recency_features USING (cuenta)
LEFT JOIN verdicts USING (cuenta)
LEFT JOIN behaviour_features USING (cuenta)
LEFT JOIN inter_arrival USING (cuenta)
LEFT JOIN burstiness b USING (cuenta)
LEFT JOIN peaks USING (cuenta)
