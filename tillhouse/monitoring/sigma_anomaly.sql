-- uses: anomaly_metrics
WITH readings AS (
    FROM (SELECT load_day, row_count::DOUBLE AS row_count, COLUMNS('_pct') FROM anomaly_metrics)
    UNPIVOT (metric_value FOR metric IN (COLUMNS(* EXCLUDE (load_day))))
)
SELECT today.load_day, today.metric, today.metric_value, count(past.metric_value)::INTEGER AS baseline_days,
       if(baseline_days >= 7, avg(past.metric_value), NULL) AS baseline_mean,
       if(baseline_days >= 7, stddev_samp(past.metric_value), NULL) AS baseline_stddev,
       (abs(today.metric_value - baseline_mean) > 3 * baseline_stddev + 1e-9) IS TRUE AS is_anomaly
FROM readings today
LEFT JOIN readings past
       ON past.metric = today.metric AND past.load_day BETWEEN today.load_day - 28 AND today.load_day - 1
GROUP BY today.load_day, today.metric, today.metric_value
