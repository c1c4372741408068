-- uses: clean_accounts
SELECT cuenta, coalesce(os, device_name, device_brand, device_model) IS NULL AS device_missing,
    if(device_missing, NULL, count(*) OVER device) AS n_device_accounts,
    if(device_missing, NULL, count(DISTINCT nullif(dato_persona_titular, '')) OVER device)
        AS n_device_holders
FROM clean_accounts
WHERE cuenta IS NOT NULL
WINDOW device AS (PARTITION BY os, device_name, device_brand, device_model)
