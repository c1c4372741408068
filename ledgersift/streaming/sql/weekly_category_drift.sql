-- uses: clean_transactions
WITH weeks AS (
    SELECT if(delivered_on < DATE '2025-01-01', NULL, date_trunc('week', delivered_on)::DATE)
            AS week_start,
        tx_category, unnest(['bizum', 'transfer', 'interest', 'salary', 'opening', 'investment',
            'seizure', 'card', 'fee', 'other']) AS category
    FROM clean_transactions
), shares AS (
    SELECT week_start, category, count(*) AS n_rows,
        greatest(avg((tx_category = category)::INTEGER), 1e-6) AS share
    FROM weeks
    GROUP BY ALL
)
SELECT a.week_start, a.n_rows, sum((a.share - e.share) * ln(a.share / e.share)) AS psi,
    psi > 0.1 AS drifted
FROM shares a LEFT JOIN shares e ON e.category = a.category AND e.week_start IS NULL
WHERE a.week_start IS NOT NULL
GROUP BY a.week_start, a.n_rows
