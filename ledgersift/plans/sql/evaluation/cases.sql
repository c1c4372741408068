-- The valid scores of labelled accounts.
-- uses: valid_scores, verdicts
FROM valid_scores JOIN verdicts USING (cuenta) WHERE label IS NOT NULL
