-- uses: master_values
WITH v AS (
    SELECT feature, label, round(value, 6) AS x FROM master_values WHERE label IS NOT NULL
), deciles AS (
    SELECT feature, list_distinct(
        list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10])
    ) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM v WHERE x IS NOT NULL GROUP BY ALL)
), bins AS (
    SELECT feature, if(x IS NULL, -1, len(list_filter(edges, lambda edge: edge < x))) AS bin,
        min(x) AS min_value, max(x) AS max_value,
        count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
    FROM v LEFT JOIN deciles USING (feature)
    GROUP BY 1, 2
), shares AS (
    SELECT *,
        if(sum(n_positive) OVER f > 0, (2 * n_positive + 1) / sum(2 * n_positive + 1) OVER f, NULL)
            AS p,
        if(sum(n_negative) OVER f > 0, (2 * n_negative + 1) / sum(2 * n_negative + 1) OVER f, NULL)
            AS q
    FROM bins
    WINDOW f AS (PARTITION BY feature)
)
SELECT * EXCLUDE (p, q), ln(p / q) AS woe,
    sum((p - q) * ln(p / q)) OVER (PARTITION BY feature) AS information_value
FROM shares
