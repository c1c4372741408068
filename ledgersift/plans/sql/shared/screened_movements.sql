-- Every posting with the reason for which it is dropped, if any.
-- uses: typed_movements, clean_accounts
SELECT *, CASE
    WHEN NOT EXISTS (FROM clean_accounts a WHERE a.cuenta IS NOT DISTINCT FROM m.cuenta)
        THEN 'orphan'
    WHEN fecoper IS NULL THEN 'bad_date'
    WHEN efecbruto IS NULL THEN 'bad_amount'
END AS reason
FROM typed_movements m
