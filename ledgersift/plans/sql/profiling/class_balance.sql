-- uses: clean_accounts, verdicts
SELECT label, count(*) AS n_accounts, count(*) / sum(count(*)) OVER () AS share,
    nullif(count(label), 0) / sum(count(label)) OVER () AS share_of_labelled
FROM clean_accounts LEFT JOIN verdicts USING (cuenta)
WHERE cuenta IS NOT NULL
GROUP BY label
