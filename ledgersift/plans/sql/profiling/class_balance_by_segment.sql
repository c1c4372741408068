-- uses: clean_accounts, verdicts
WITH labelled AS (FROM clean_accounts JOIN verdicts USING (cuenta) WHERE label IS NOT NULL)
SELECT dimension, segment, count(*) AS n_accounts, count(*) FILTER (label = 1) AS n_positive,
    avg(label) AS positive_rate, avg(label) / (SELECT nullif(avg(label), 0) FROM labelled) AS lift
FROM labelled UNPIVOT INCLUDE NULLS (segment FOR dimension IN (
    tipo_de_persona_titular, tipo_de_documento, pais_residencia_ok, provincia_ok, os, device_brand
))
GROUP BY dimension, segment
