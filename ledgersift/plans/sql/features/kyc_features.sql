-- uses: clean_accounts, cleaned_texts, parsed_numbers
SELECT cuenta,
    CASE WHEN age_years < 25 THEN 'under_25' WHEN age_years < 35 THEN '25_34'
        WHEN age_years < 50 THEN '35_49' WHEN age_years < 65 THEN '50_64'
        WHEN age_years >= 65 THEN '65_plus'
    END AS age_band,
    lower(pais_de_nacimiento) <> lower(pais_de_nacionalidad_titular) AS born_elsewhere,
    lower(pais_residencia_ok) <> lower(pais_de_nacionalidad_titular) AS lives_elsewhere,
    (5 - list_count([age_years::VARCHAR, pais_de_nacimiento, pais_de_nacionalidad_titular,
        pais_residencia_ok, provincia_ok]))::INTEGER AS n_missing,
    CASE WHEN lower(job.repaired)
        NOT IN ('', 'no info', 'noinfo', 'n/a', 'na', 'none', 'null', 'nan', '-', '?')
        THEN upper(job.repaired)
    END AS profession,
    income.parsed AS stated_income
FROM clean_accounts
LEFT JOIN cleaned_texts job ON job.raw = profesion
LEFT JOIN parsed_numbers income ON income.raw = ingresos AND income.parsed >= 0
WHERE cuenta IS NOT NULL
