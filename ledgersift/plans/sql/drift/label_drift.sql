-- uses: time_split
WITH baseline AS (
    SELECT count(label) AS n_baseline, sum(label) AS c, sum(1 - label) AS d
    FROM time_split
    WHERE split = 'train'
), quarters AS (
    SELECT date_trunc('quarter', first_tx_date)::DATE AS quarter, count(*) AS n_accounts,
        count(label) AS n_labelled, sum(label) AS a, sum(1 - label) AS b
    FROM time_split
    WHERE split != 'train'
    GROUP BY ALL
), tests AS (
    SELECT quarter, n_accounts, n_labelled, a / n_labelled AS positive_rate, n_baseline,
        c / n_baseline AS baseline_rate,
        (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0)
            AS statistic
    FROM (
        SELECT *, (SELECT n_baseline FROM baseline) AS n_baseline,
            (SELECT c FROM baseline) AS c, (SELECT d FROM baseline) AS d
        FROM quarters
    )
), tails AS (
    SELECT *, CASE WHEN statistic < 1e-20 THEN 1 ELSE abs(1 - list_sum(list_transform(
        range(200 + statistic::BIGINT),
        lambda k: exp((0.5 + k) * ln(statistic / 2) - statistic / 2 - lgamma(1.5 + k))
    ))) END AS p_value
    FROM tests
)
SELECT *, coalesce(p_value < 0.05, false) AS drifted FROM tails
