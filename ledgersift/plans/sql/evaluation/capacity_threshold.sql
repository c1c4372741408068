-- uses: precision_recall_curve
WITH points AS (SELECT *, unnest([25, 250, 2500]) AS capacity FROM precision_recall_curve), best AS (
    SELECT screener, scored_on, capacity,
        min(threshold) FILTER (p.tp + fp <= capacity) AS threshold,
        max(if(p.tp + fp <= capacity, p.tp + fp, 0)) AS n_flagged,
        max(if(p.tp + fp <= capacity, p.tp, 0)) AS tp, max(p.tp) AS n_positive
    FROM points p
    GROUP BY ALL
)
SELECT * EXCLUDE (n_positive), tp / nullif(n_flagged, 0) AS "precision",
    tp / nullif(n_positive, 0) AS recall
FROM best
