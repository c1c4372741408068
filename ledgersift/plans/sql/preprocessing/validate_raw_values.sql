-- uses: parsed_dates, parsed_numbers
WITH required AS (
    SELECT 'raw_accounts' AS table_name, unnest(['cuenta', 'fecha_de_nacimiento',
        'pais_de_nacimiento', 'pais_de_nacionalidad_titular', 'pais_residencia_ok', 'provincia_ok',
        'tipo_de_documento', 'saldo_31_12_2025']) AS column_name
    UNION ALL
    SELECT 'raw_movements',
        unnest(['cuenta', 'fecoper', 'fecvalor', 'efecbruto', 'indcarabo', 'desmovefec'])
), cells AS (
    SELECT 'raw_accounts' AS table_name, column_name, raw FROM raw_accounts
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'raw_movements', column_name, raw FROM raw_movements
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (delivered_on))))
), checked AS (
    SELECT *,
        coalesce(trim(regexp_replace(raw, '[\pZ\t-\r\x1C-\x1F\x85]+', ' ', 'g'), ' '), '') AS tidied,
        CASE
            WHEN column_name LIKE 'fec%'
                THEN raw IN (SELECT raw FROM parsed_dates WHERE parsed IS NOT NULL)
            WHEN column_name = 'indcarabo' THEN tidied IN ('+', '-')
            ELSE raw IN (SELECT raw FROM parsed_numbers)
        END AS parses
    FROM cells
), counts AS (
    SELECT table_name, column_name,
        count(*) FILTER (tidied = '') AS missing,
        CASE WHEN regexp_matches(column_name, '^(fec|saldo|efecbruto|indcarabo)')
            THEN count(*) FILTER (tidied <> '' AND NOT parses)
        END AS invalid,
        CASE WHEN table_name = 'raw_accounts' AND column_name = 'cuenta'
            THEN count(nullif(tidied, '')) - count(DISTINCT nullif(tidied, ''))
        END AS duplicate_key
    FROM required LEFT JOIN checked USING (table_name, column_name)
    GROUP BY table_name, column_name
)
FROM counts UNPIVOT (n_violations FOR check_name IN (missing, invalid, duplicate_key))
