-- uses: screened_movements
SELECT * EXCLUDE (delivered, n_repaired, reason) FROM screened_movements WHERE reason IS NULL
