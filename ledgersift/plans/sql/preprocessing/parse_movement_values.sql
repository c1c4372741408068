-- uses: typed_movements
SELECT delivered.cuenta, fecoper, fecvalor, efecbruto, signed_amount, is_credit, is_debit
FROM typed_movements
