-- uses: account_records
SELECT * EXCLUDE (line_no), line_no, count(*) OVER (PARTITION BY cuenta) AS n_records
FROM account_records
QUALIFY row_number() OVER (PARTITION BY cuenta ORDER BY line_no) = 1
