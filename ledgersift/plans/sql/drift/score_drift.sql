-- uses: valid_scores, ks_tests, stability_indexes
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY screener ORDER BY scored_on) AS run FROM valid_scores
), runs AS (
    SELECT s.screener, s.scored_on, count(*) AS n_scores, avg(s.score) AS mean_score,
        count(*) FILTER (s.score >= 0.5) AS n_flagged,
        if(min(s.run) > 1, count(*) FILTER (s.score >= 0.5 AND coalesce(p.score, 0) < 0.5), NULL)
            AS n_newly_flagged
    FROM numbered s
    LEFT JOIN numbered p ON p.screener = s.screener AND p.cuenta = s.cuenta AND p.run = s.run - 1
    GROUP BY s.screener, s.scored_on
)
SELECT runs.*, psi, statistic AS ks
FROM stability_indexes
JOIN ks_tests USING (source, feature, period)
JOIN runs ON screener = feature AND scored_on = period
WHERE source = 'scores'
