-- uses: stability_indexes
SELECT * EXCLUDE (source) RENAME (period AS month) FROM stability_indexes WHERE source = 'postings'
