-- uses: typed_movements
SELECT cuenta, indcarabo, desmovefec, tipoper, observac, tipprod, n_repaired FROM typed_movements
