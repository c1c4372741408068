-- For each window, how often each value occurs in it and in its baseline.
-- uses: drift_samples
SELECT w.source, w.feature, w.period, s.value,
    count(*) FILTER (s.period IS NULL) AS in_baseline, count(s.period) AS in_window
FROM (SELECT DISTINCT source, feature, period FROM drift_samples WHERE period IS NOT NULL) w
JOIN drift_samples s USING (source, feature)
WHERE s.period IS NULL OR s.period = w.period
GROUP BY ALL
