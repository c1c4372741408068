-- uses: linear_terms
SELECT *, 1 / (1 + exp(least(-margin, 700))) AS risk_score
FROM (
    SELECT cuenta,
        sum(weight * z) + (SELECT weight FROM model_weights WHERE feature = 'intercept') AS margin
    FROM linear_terms
    GROUP BY cuenta
)
