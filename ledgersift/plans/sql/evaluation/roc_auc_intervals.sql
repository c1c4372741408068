-- uses: cases
WITH placements AS (
    SELECT screener, scored_on, c.cuenta, c.label,
        avg((sign(c.score - other.score) * (2 * c.label - 1) + 1) / 2) AS beaten
    FROM cases c JOIN cases other USING (screener, scored_on)
    WHERE c.label != other.label
    GROUP BY ALL
), measured AS (
    SELECT screener, scored_on, avg(beaten) AS roc_auc, sqrt(
        var_samp(beaten) FILTER (label = 1) / sum(label)
        + var_samp(beaten) FILTER (label = 0) / sum(1 - label)
    ) AS standard_error
    FROM placements
    GROUP BY ALL
)
SELECT *,
    if(standard_error IS NULL, NULL, greatest(roc_auc - 1.959963984540054 * standard_error, 0))
        AS auc_low,
    if(standard_error IS NULL, NULL, least(roc_auc + 1.959963984540054 * standard_error, 1))
        AS auc_high
FROM (SELECT DISTINCT screener, scored_on FROM cases) LEFT JOIN measured USING (screener, scored_on)
