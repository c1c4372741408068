-- Every posting, cleaned, beside the row as it was delivered.
-- uses: cleaned_texts, parsed_dates, parsed_numbers
SELECT m AS delivered, k.repaired AS cuenta, operated.parsed AS fecoper, valued.parsed AS fecvalor,
    amount.parsed AS efecbruto, i.repaired AS indcarabo, d.repaired AS desmovefec,
    t.repaired AS tipoper, o.repaired AS observac, p.repaired AS tipprod, m.delivered_on,
    abs(amount.parsed) * CASE i.repaired WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END + 0.0
        AS signed_amount,
    coalesce(i.repaired = '+', false) AS is_credit,
    coalesce(i.repaired = '-', false) AS is_debit,
    CASE
        WHEN regexp_matches(upper(d.repaired), 'BIZUM') THEN 'bizum'
        WHEN regexp_matches(upper(d.repaired), 'TRANSFER') THEN 'transfer'
        WHEN regexp_matches(upper(d.repaired), 'INTERES') THEN 'interest'
        WHEN regexp_matches(upper(d.repaired), 'NOMINA|SALARIO') THEN 'salary'
        WHEN regexp_matches(upper(d.repaired), 'APERTURA') THEN 'opening'
        WHEN regexp_matches(upper(d.repaired), 'FONDOS|INVERSI') THEN 'investment'
        WHEN regexp_matches(upper(d.repaired), 'EMBARGO') THEN 'seizure'
        WHEN regexp_matches(upper(d.repaired), 'TARJETA|VENTA|COMPRA') THEN 'card'
        WHEN regexp_matches(upper(d.repaired), 'COMISION|CARGO') THEN 'fee'
        ELSE 'other'
    END AS tx_category,
    len(list_filter([k, i, d, t, o, p], lambda x: x.repaired <> x.tidied))::INTEGER AS n_repaired
FROM raw_movements m
LEFT JOIN cleaned_texts k ON k.raw = m.cuenta
LEFT JOIN cleaned_texts i ON i.raw = m.indcarabo
LEFT JOIN cleaned_texts d ON d.raw = m.desmovefec
LEFT JOIN cleaned_texts t ON t.raw = m.tipoper
LEFT JOIN cleaned_texts o ON o.raw = m.observac
LEFT JOIN cleaned_texts p ON p.raw = m.tipprod
LEFT JOIN parsed_dates operated ON operated.raw = m.fecoper
LEFT JOIN parsed_dates valued ON valued.raw = m.fecvalor
LEFT JOIN parsed_numbers amount ON amount.raw = m.efecbruto
