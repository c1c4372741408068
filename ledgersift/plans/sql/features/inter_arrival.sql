-- uses: postings
SELECT cuenta, count(gap) AS n_gaps, min(gap) AS min_gap, max(gap) AS max_gap,
    avg(gap) AS mean_gap, median(gap::DOUBLE) AS median_gap, stddev_pop(gap) AS sd_gap
FROM (
    SELECT cuenta, fecoper - lag(fecoper) OVER (PARTITION BY cuenta ORDER BY fecoper) AS gap
    FROM postings
)
GROUP BY cuenta
