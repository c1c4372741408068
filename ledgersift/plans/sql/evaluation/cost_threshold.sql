-- uses: precision_recall_curve
WITH choices AS (
    SELECT screener, scored_on, threshold, tp + fp AS n_flagged, tp FROM precision_recall_curve
    UNION
    SELECT screener, scored_on, NULL, 0, 0 FROM precision_recall_curve
), priced AS (
    SELECT *, max(tp) OVER (PARTITION BY screener, scored_on) - tp AS n_missed,
        unnest([5, 20, 100]) AS miss_cost
    FROM choices
)
SELECT screener, scored_on, miss_cost, threshold, n_flagged, n_missed,
    n_flagged + miss_cost * n_missed AS total_cost
FROM priced
QUALIFY row_number() OVER (
    PARTITION BY screener, scored_on, miss_cost ORDER BY total_cost, n_flagged
) = 1
