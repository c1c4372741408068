-- Each account's standardised value of each feature of the stored linear model.
-- uses: master_values
SELECT cuenta, feature, value, weight, coalesce((value - center) / spread, 0) AS z
FROM master_values JOIN model_weights USING (feature)
WHERE cuenta IS NOT NULL
