-- uses: ks_tests, stability_indexes, chi_squared_tests
SELECT period AS quarter, feature, test_name, n_baseline, n_window, statistic, p_value,
    if(test_name = 'psi', statistic > 0.1, p_value < 0.05) AS drifted
FROM (
    SELECT *, 'ks' AS test_name FROM ks_tests
    UNION ALL BY NAME
    SELECT *, psi AS statistic, 'psi' AS test_name FROM stability_indexes
    UNION ALL BY NAME
    SELECT *, 'chi2' AS test_name FROM chi_squared_tests
)
WHERE source = 'accounts' AND n_baseline > 0
