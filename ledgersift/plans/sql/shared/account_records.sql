-- Every account record, cleaned.
-- uses: parsed_dates, parsed_numbers
WITH tidy AS (
    SELECT line_no, fecha_de_nacimiento, saldo_31_12_2025, profesion, ingresos,
        trim(regexp_replace(COLUMNS('^(cuenta|dato_|tipo_|pais_|provincia_|os|device_)'),
            '[\pZ\t-\r\x1C-\x1F\x85]+', ' ', 'g'), ' ')
    FROM raw_accounts
), real_values AS (
    SELECT line_no, CASE
        WHEN lower(COLUMNS('^(pais_|provincia_|os|device_)'))
            NOT IN ('', 'no info', 'noinfo', 'n/a', 'na', 'none', 'null', 'nan', '-', '?')
        THEN COLUMNS('^(pais_|provincia_|os|device_)')
    END
    FROM tidy
)
SELECT line_no, cuenta, dato_persona_titular,
    tipo_de_persona_tiular AS tipo_de_persona_titular,
    born.parsed AS fecha_de_nacimiento,
    v.pais_de_nacimiento, v.pais_de_nacionalidad_titular, v.pais_residencia_ok, v.provincia_ok,
    if(tipo_de_documento = 'NF-DNI', 'NIF-DNI', tipo_de_documento) AS tipo_de_documento,
    v.os, v.device_name, v.device_brand, v.device_model,
    balance.parsed AS balance_2025_12_31, profesion, ingresos,
    CASE WHEN round((DATE '2025-12-31' - born.parsed) / 365.25::DOUBLE, 2) BETWEEN 14 AND 110
        THEN round((DATE '2025-12-31' - born.parsed) / 365.25::DOUBLE, 2)
    END AS age_years
FROM tidy
JOIN real_values v USING (line_no)
LEFT JOIN parsed_dates born ON born.raw = tidy.fecha_de_nacimiento
LEFT JOIN parsed_numbers balance ON balance.raw = tidy.saldo_31_12_2025
