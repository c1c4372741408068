-- uses: clean_transactions
SELECT * REPLACE (
    nullif(cuenta, '') AS cuenta, nullif(indcarabo, '') AS indcarabo,
    nullif(desmovefec, '') AS desmovefec, nullif(tipoper, '') AS tipoper,
    nullif(observac, '') AS observac, nullif(tipprod, '') AS tipprod
)
FROM clean_transactions
