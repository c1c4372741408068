-- uses: cases
SELECT DISTINCT screener, scored_on, score AS threshold,
    (sum(label) OVER so_far)::BIGINT AS tp, (sum(1 - label) OVER so_far)::BIGINT AS fp,
    tp / (tp + fp) AS "precision", tp / nullif(sum(label) OVER run, 0) AS recall,
    fp / nullif(sum(1 - label) OVER run, 0) AS false_positive_rate
FROM cases
WINDOW run AS (PARTITION BY screener, scored_on),
    so_far AS (PARTITION BY screener, scored_on ORDER BY score DESC)
