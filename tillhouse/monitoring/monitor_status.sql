-- uses: monitor_readings, anomaly_metrics
WITH days AS (
    SELECT age, coalesce(row_count, 0)::DOUBLE AS row_count, null_date_pct, null_payment_pct, null_discount_pct
    FROM range(29) ages(age) LEFT JOIN anomaly_metrics ON load_day = DATE '2024-12-31' - age::INTEGER
    WHERE DATE '2024-12-31' - age::INTEGER >= (SELECT min(load_day) FROM anomaly_metrics)
), anomalies AS (
    SELECT metric FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (age)) INTO NAME metric VALUE level)
    GROUP BY metric
    HAVING count(*) FILTER (age > 0) >= 7
       AND abs(max(level) FILTER (age = 0) - avg(level) FILTER (age > 0)) > 3 * stddev_samp(level) FILTER (age > 0) + 1e-9
)
SELECT * EXCLUDE (run_at) FROM monitor_readings WHERE run_at = TIMESTAMP '2025-01-01'
UNION ALL
SELECT 'anomalous_metrics', 'all', count(*), if(count(*) > 0, 'error', 'pass') FROM anomalies
