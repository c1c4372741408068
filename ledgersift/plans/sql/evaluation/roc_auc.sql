-- uses: cases
WITH pairs AS (
    SELECT screener, scored_on, avg((sign(p.score - n.score) + 1) / 2) AS auc
    FROM cases p JOIN cases n USING (screener, scored_on)
    WHERE p.label = 1 AND n.label = 0
    GROUP BY ALL
)
SELECT screener, scored_on, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative, any_value(auc) AS roc_auc
FROM cases LEFT JOIN pairs USING (screener, scored_on)
GROUP BY ALL
