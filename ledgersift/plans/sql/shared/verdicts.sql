-- Each reviewed key's label.
SELECT cuenta, max(is_mule::INTEGER) AS label FROM account_labels GROUP BY cuenta
