-- uses: master_dataset
WITH cells AS (
    SELECT cuenta, feature, category, first_tx_date < DATE '2025-01-01' AS trains,
        list_position(['tipo_de_documento', 'provincia_ok', 'os', 'device_brand'], feature) AS place
    FROM master_dataset UNPIVOT INCLUDE NULLS (
        category FOR feature IN (tipo_de_documento, provincia_ok, os, device_brand)
    )
    WHERE cuenta IS NOT NULL
), vocabularies AS (
    SELECT place,
        coalesce(list_sort(list(DISTINCT category) FILTER (trains AND category IS NOT NULL)), [])
            AS known
    FROM cells
    GROUP BY place
), layout AS (
    SELECT *, sum(len(known) + 1) OVER (ORDER BY place) - len(known) - 1 AS first_slot,
        sum(len(known) + 1) OVER () AS total
    FROM vocabularies
)
SELECT cuenta, feature, category,
    coalesce(list_position(known, category) - 1, len(known))::INTEGER AS code,
    (first_slot + code)::INTEGER AS slot, total::INTEGER AS n_slots
FROM cells JOIN layout USING (place)
