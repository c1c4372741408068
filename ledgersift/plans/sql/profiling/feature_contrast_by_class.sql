-- uses: master_values
WITH v AS (SELECT feature, label, round(value, 6) AS x FROM master_values), pairs AS (
    SELECT feature, avg((sign(p.x - n.x) + 1) / 2) AS auc
    FROM v p JOIN v n USING (feature)
    WHERE p.label = 1 AND n.label = 0
    GROUP BY feature
)
SELECT feature,
    count(x) FILTER (label = 1) AS n_positive, count(x) FILTER (label = 0) AS n_negative,
    avg(x) FILTER (label = 1) AS mean_positive, avg(x) FILTER (label = 0) AS mean_negative,
    median(x) FILTER (label = 1) AS median_positive,
    median(x) FILTER (label = 0) AS median_negative,
    any_value(auc) AS auc
FROM v LEFT JOIN pairs USING (feature)
GROUP BY feature
