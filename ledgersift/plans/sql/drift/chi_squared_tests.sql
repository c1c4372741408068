-- The chi-squared test of every window of every watched category.
-- uses: clean_transactions, clean_accounts, early_life_features
WITH samples AS (
    SELECT 'postings' AS source, feature, value,
        if(fecoper < DATE '2025-01-01', NULL, date_trunc('month', fecoper)::DATE) AS period
    FROM clean_transactions
    UNPIVOT INCLUDE NULLS (value FOR feature IN (tx_category, tipoper, tipprod))
    UNION ALL
    SELECT 'accounts', feature, value,
        if(start_date < DATE '2025-01-01', NULL, date_trunc('quarter', start_date)::DATE)
    FROM (FROM early_life_features JOIN clean_accounts USING (cuenta))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (os, device_brand, tipo_de_documento))
), counts AS (
    SELECT w.source, w.feature, w.period, s.value,
        count(*) FILTER (s.period IS NULL) AS b, count(s.period) AS w
    FROM (SELECT DISTINCT source, feature, period FROM samples WHERE period IS NOT NULL) w
    JOIN samples s USING (source, feature)
    WHERE s.period IS NULL OR s.period = w.period
    GROUP BY ALL
), cells AS (
    SELECT *, (b + w) * nullif(sum(b) OVER pair, 0) / sum(b + w) OVER pair AS expected_b,
        b + w - expected_b AS expected_w
    FROM counts
    WINDOW pair AS (PARTITION BY source, feature, period)
), tests AS (
    SELECT source, feature, period, sum(b)::BIGINT AS n_baseline, sum(w)::BIGINT AS n_window,
        sum(pow(b - expected_b, 2) / expected_b + pow(w - expected_w, 2) / expected_w) AS statistic,
        (nullif(count(expected_b), 0) - 1)::INTEGER AS dof
    FROM cells
    GROUP BY ALL
)
SELECT *, CASE WHEN statistic < 1e-20 THEN 1 ELSE abs(1 - list_sum(list_transform(
    range(200 + statistic::BIGINT),
    lambda k: exp((dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))
))) END AS p_value
FROM tests
