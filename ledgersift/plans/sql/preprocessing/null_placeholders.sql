WITH tidy AS (
    SELECT line_no, trim(regexp_replace(COLUMNS('^(pais_|provincia_|os|device_)'),
        '[\pZ\t-\r\x1C-\x1F\x85]+', ' ', 'g'), ' ')
    FROM raw_accounts
), nulled AS (
    SELECT line_no, list_count([*COLUMNS(* EXCLUDE (line_no))]) AS n_before, CASE
        WHEN lower(COLUMNS(* EXCLUDE (line_no))) NOT IN ('', 'no info', 'noinfo', 'n/a', 'na',
            'none', 'null', 'nan', '-', '?', 'unknown', 'desconocido', 'sin datos')
        THEN COLUMNS(* EXCLUDE (line_no))
    END
    FROM tidy
)
SELECT * EXCLUDE (n_before),
    (n_before - list_count([*COLUMNS(* EXCLUDE (line_no, n_before))]))::INTEGER AS n_nulled
FROM nulled
