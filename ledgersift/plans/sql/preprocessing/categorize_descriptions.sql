-- uses: typed_movements
SELECT desmovefec, tx_category, count(*) AS n_rows FROM typed_movements GROUP BY ALL
