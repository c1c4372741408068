-- uses: chi_squared_tests
SELECT * EXCLUDE (source) RENAME (period AS month) FROM chi_squared_tests WHERE source = 'postings'
