-- uses: postings
WITH numbered AS (
    SELECT cuenta, fecoper, cents > 0 AS incoming,
        sum(abs(cents)) OVER (PARTITION BY cuenta, cents > 0 ORDER BY fecoper
            ROWS UNBOUNDED PRECEDING) AS last_cent,
        last_cent - abs(cents) AS cents_before
    FROM postings
    WHERE cents <> 0
), matches AS (
    SELECT cuenta, greatest(o.fecoper - i.fecoper, 0) AS dwell,
        least(i.last_cent, o.last_cent) - greatest(i.cents_before, o.cents_before) AS cents
    FROM numbered i JOIN numbered o USING (cuenta)
    WHERE i.incoming AND NOT o.incoming
)
SELECT cuenta, sum(cents) / 100 AS matched_amount,
    sum(cents * dwell) / sum(cents) AS mean_dwell_days,
    sum(if(dwell <= 3, cents, 0)) / sum(cents) AS quick_share
FROM matches
WHERE cents > 0
GROUP BY cuenta
