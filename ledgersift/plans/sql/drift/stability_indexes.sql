-- The population stability index of every window.
-- uses: drift_sample_pairs, decile_edges
WITH bins AS (
    SELECT source, feature, period, edges IS NOT NULL AS has_edges,
        if(value IS NULL, -1, len(list_filter(edges, lambda edge: edge < value))) AS bin,
        sum(in_baseline) AS b, sum(in_window) AS w
    FROM drift_sample_pairs LEFT JOIN decile_edges USING (source, feature)
    GROUP BY ALL
), shares AS (
    SELECT *, greatest(b / nullif(sum(b) OVER pair, 0), 1e-6) AS e,
        greatest(w / sum(w) OVER pair, 1e-6) AS a
    FROM bins
    WINDOW pair AS (PARTITION BY source, feature, period)
)
SELECT source, feature, period, sum(b)::BIGINT AS n_baseline, sum(w)::BIGINT AS n_window,
    sum((a - e) * ln(a / e)) FILTER (has_edges) AS psi
FROM shares
GROUP BY ALL
