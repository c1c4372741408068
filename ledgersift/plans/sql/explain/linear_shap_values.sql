-- uses: linear_terms, score_stored_linear
SELECT cuenta, feature, value AS feature_value,
    weight * (z - avg(z) OVER (PARTITION BY feature)) AS contribution,
    (SELECT avg(margin) FROM score_stored_linear) AS base_value
FROM linear_terms
