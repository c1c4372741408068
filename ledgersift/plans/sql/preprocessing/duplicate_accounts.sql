-- uses: account_records
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (line_no))::VARCHAR FROM account_records)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (cuenta))))
), differing AS (
    SELECT cuenta, name FROM (SELECT DISTINCT * FROM cells) GROUP BY cuenta, name HAVING count(*) > 1
), versions AS (
    SELECT DISTINCT * EXCLUDE (line_no) FROM account_records
)
SELECT cuenta, count(*) AS n_rows,
    (SELECT count(*) FROM versions v WHERE v.cuenta IS NOT DISTINCT FROM r.cuenta) AS n_versions,
    min(line_no) AS kept_line_no,
    (SELECT string_agg(name, ',' ORDER BY name) FROM differing d
        WHERE d.cuenta IS NOT DISTINCT FROM r.cuenta) AS conflicts
FROM account_records r
GROUP BY cuenta
HAVING count(*) > 1
