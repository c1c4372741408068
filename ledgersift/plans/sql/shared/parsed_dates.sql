-- Every distinct text that is a valid date, with that date.
WITH texts AS (
    SELECT unnest([fecoper, fecvalor]) AS raw FROM raw_movements
    UNION
    SELECT fecha_de_nacimiento FROM raw_accounts
)
SELECT raw, try_strptime(raw, '%Y%m%d')::DATE AS parsed
FROM texts
WHERE regexp_full_match(raw, '[0-9]{8}') AND raw BETWEEN '16770922' AND '22620411'
