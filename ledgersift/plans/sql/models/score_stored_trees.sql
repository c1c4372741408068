-- uses: leaves_reached
SELECT model_name, cuenta, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS risk_score
FROM leaves_reached
GROUP BY model_name, cuenta
