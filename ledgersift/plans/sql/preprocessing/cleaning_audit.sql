-- uses: account_records, clean_accounts, screened_movements, master_dataset
WITH versions AS (SELECT DISTINCT * EXCLUDE (line_no) FROM account_records)
FROM (VALUES
    ('accounts', 'read', (SELECT count(*) FROM raw_accounts)),
    ('accounts', 'exact_duplicate',
        (SELECT count(*) FROM raw_accounts) - (SELECT count(*) FROM versions)),
    ('accounts', 'repeated_key',
        (SELECT count(*) FROM versions) - (SELECT count(*) FROM clean_accounts)),
    ('accounts', 'written', (SELECT count(*) FROM clean_accounts)),
    ('transactions', 'read', (SELECT count(*) FROM raw_movements)),
    ('transactions', 'orphan', (SELECT count(*) FROM screened_movements WHERE reason = 'orphan')),
    ('transactions', 'incomplete',
        (SELECT count(*) FROM screened_movements WHERE reason <> 'orphan')),
    ('transactions', 'written', (SELECT count(*) FROM screened_movements WHERE reason IS NULL)),
    ('master', 'written', (SELECT count(*) FROM master_dataset))
) audit(table_name, stage, n_rows)
