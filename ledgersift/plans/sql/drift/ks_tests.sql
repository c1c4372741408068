-- The Kolmogorov-Smirnov test of every window.
-- uses: drift_sample_pairs
WITH counts AS (
    SELECT source, feature, period, value,
        if(value IS NULL, 0, in_baseline) AS b, if(value IS NULL, 0, in_window) AS w
    FROM drift_sample_pairs
), gaps AS (
    SELECT *, abs(sum(b) OVER (pair ORDER BY value) / nullif(sum(b) OVER pair, 0)
        - sum(w) OVER (pair ORDER BY value) / nullif(sum(w) OVER pair, 0)) AS gap
    FROM counts
    WINDOW pair AS (PARTITION BY source, feature, period)
), tests AS (
    SELECT source, feature, period, sum(b)::BIGINT AS n_baseline, sum(w)::BIGINT AS n_window,
        max(gap) AS statistic,
        statistic * sqrt(n_baseline * n_window / (n_baseline + n_window)) AS x
    FROM gaps
    GROUP BY source, feature, period
)
SELECT * EXCLUDE (x), if(x < 0.1, 1,
    2 * list_sum(list_transform(range(1, 200), lambda k: pow(-1, k - 1) * exp(-2 * k * k * x * x)))
) AS p_value
FROM tests
