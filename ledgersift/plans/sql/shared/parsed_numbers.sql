-- Every distinct text that is a valid number, with that number.
WITH texts AS (
    SELECT efecbruto AS raw FROM raw_movements
    UNION
    SELECT unnest([saldo_31_12_2025, ingresos]) FROM raw_accounts
), bare AS (
    SELECT raw, regexp_replace(raw, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS digits FROM texts
)
SELECT raw, try_cast(digits AS DOUBLE) + 0.0 AS parsed
FROM bare
WHERE regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(parsed)
