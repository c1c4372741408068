-- uses: postings, inter_arrival
WITH peaks AS (
    SELECT cuenta, fecoper AS peak_day, count(*) AS n
    FROM postings
    GROUP BY cuenta, fecoper
    QUALIFY row_number() OVER (PARTITION BY cuenta ORDER BY count(*) DESC, fecoper) = 1
)
SELECT cuenta, n_gaps,
    if(n_gaps >= 2, (sd_gap - mean_gap) / nullif(sd_gap + mean_gap, 0), NULL) AS burstiness,
    peak_day, n / (n_gaps + 1) AS peak_day_share
FROM inter_arrival JOIN peaks USING (cuenta)
