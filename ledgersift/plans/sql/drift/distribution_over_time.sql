-- uses: drift_samples, decile_edges
WITH binned AS (
    SELECT feature, date_trunc('month', day)::DATE AS month, edges,
        if(value IS NULL, -1, len(list_filter(edges, lambda edge: edge < value))) AS own_bin,
        unnest(range(-1, len(edges) + 1))::INTEGER AS bin
    FROM drift_samples JOIN decile_edges USING (source, feature)
    WHERE source = 'postings'
)
SELECT feature, month, bin, edges[bin + 1] AS upper_edge,
    count(*) FILTER (own_bin = bin) AS n_rows, avg((own_bin = bin)::INTEGER) AS share
FROM binned
GROUP BY ALL
