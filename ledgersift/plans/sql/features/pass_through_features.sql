-- uses: postings
WITH inflows AS (
    SELECT cuenta, cents, EXISTS (
        FROM postings o
        WHERE o.cuenta = i.cuenta AND o.fecoper BETWEEN i.fecoper AND i.fecoper + 3
            AND -o.cents * 10 BETWEEN i.cents * 9 AND i.cents * 10
    ) AS passed
    FROM postings i
    WHERE cents > 0
)
SELECT cuenta, count(*) AS n_inflows, count(*) FILTER (passed) AS n_passed,
    sum(if(passed, cents, 0)) / 100 AS passed_amount,
    sum(if(passed, cents, 0)) / sum(cents) AS passed_share
FROM inflows
GROUP BY cuenta
