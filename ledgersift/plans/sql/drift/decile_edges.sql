-- The distinct deciles of every baseline.
-- uses: drift_samples
SELECT source, feature, list_sort(list_distinct(
    list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10])
)) AS edges
FROM (
    SELECT source, feature, list(value ORDER BY value) AS sorted
    FROM drift_samples
    WHERE period IS NULL AND value IS NOT NULL
    GROUP BY ALL
)
