-- uses: account_records
SELECT * EXCLUDE (line_no)
FROM account_records
QUALIFY row_number() OVER (PARTITION BY cuenta ORDER BY line_no) = 1
