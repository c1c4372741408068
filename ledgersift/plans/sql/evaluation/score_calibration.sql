-- The Wilson bounds are the two rates that lie exactly z standard errors from the observed one.
-- uses: cases
WITH bands AS (
    SELECT screener, scored_on, least(floor(score * 10) + 1, 10)::INTEGER AS band,
        count(*) AS n_cases, avg(score) AS mean_score, avg(pow(score - label, 2)) AS brier_score,
        avg(label) AS positive_rate
    FROM cases
    GROUP BY ALL
), quadratic AS (
    SELECT *, 1 + pow(1.959963984540054, 2) / n_cases AS a, 2 * positive_rate + a - 1 AS b,
        sqrt(b * b - 4 * a * positive_rate * positive_rate) AS root
    FROM bands
)
SELECT * EXCLUDE (a, b, root), round((b - root) / (2 * a), 12) AS rate_low,
    round((b + root) / (2 * a), 12) AS rate_high,
    mean_score BETWEEN rate_low AND rate_high AS is_calibrated
FROM quadratic
