-- uses: anomaly_metrics
WITH days AS (
    SELECT load_day, row_count,
           (SELECT if(count(*) = 7, sum(row_count), NULL) FROM anomaly_metrics past
            WHERE past.load_day BETWEEN today.load_day - 7 AND today.load_day - 1) AS week
    FROM anomaly_metrics today
)
SELECT load_day, row_count, week / 7 AS baseline, (row_count - baseline) / nullif(baseline, 0) AS relative_change,
       CASE WHEN relative_change IS NULL THEN 'no_baseline' WHEN abs(7 * row_count - week) * 2 > week THEN 'error'
            WHEN abs(7 * row_count - week) * 10 > 3 * week THEN 'warn' ELSE 'pass' END AS status
FROM days
