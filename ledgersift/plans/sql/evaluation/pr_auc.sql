-- uses: cases
SELECT screener, scored_on, count(*) FILTER (label = 1) AS n_positive, avg(label) AS base_rate,
    avg(share_above) FILTER (label = 1) AS pr_auc
FROM (
    SELECT *, avg(label) OVER (PARTITION BY screener, scored_on ORDER BY score DESC) AS share_above
    FROM cases
)
GROUP BY ALL
