-- uses: ks_tests
SELECT * EXCLUDE (source) RENAME (period AS month) FROM ks_tests WHERE source = 'postings'
