-- uses: cases
WITH bins AS (
    SELECT screener, scored_on, bin::INTEGER AS bin, count(*) AS n_cases,
        count(*) FILTER (label = 1) AS n_positive, min(score) AS min_score, max(score) AS max_score
    FROM (
        SELECT *, ntile(10) OVER (PARTITION BY screener, scored_on ORDER BY score DESC, cuenta) AS bin
        FROM cases
    )
    GROUP BY ALL
)
SELECT *,
    n_positive / n_cases / nullif(sum(n_positive) OVER run / sum(n_cases) OVER run, 0) AS lift,
    sum(n_positive) OVER (run ORDER BY bin) / nullif(sum(n_positive) OVER run, 0) AS cumulative_gain
FROM bins
WINDOW run AS (PARTITION BY screener, scored_on)
