-- uses: clean_accounts, verdicts
WITH RECURSIVE accounts AS (FROM clean_accounts WHERE cuenta IS NOT NULL), links AS (
    SELECT a.cuenta AS here, b.cuenta AS there
    FROM accounts a JOIN accounts b USING (dato_persona_titular)
    WHERE dato_persona_titular <> ''
    UNION
    SELECT a.cuenta, b.cuenta
    FROM accounts a JOIN accounts b USING (os, device_name, device_brand, device_model)
), reach AS (
    SELECT cuenta, cuenta AS other FROM accounts
    UNION
    SELECT cuenta, there FROM reach JOIN links ON here = other
)
SELECT reach.cuenta, min(other) AS group_id, count(*) AS group_size,
    count(*) FILTER (label = 1 AND other <> reach.cuenta) AS n_other_positive
FROM reach LEFT JOIN verdicts ON verdicts.cuenta = other
GROUP BY reach.cuenta
