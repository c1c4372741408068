-- uses: screened_movements
SELECT delivered.*, reason FROM screened_movements WHERE reason IS NOT NULL
