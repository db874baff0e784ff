-- uses: freshness_check, volume_anomaly, orphan_rate, sigma_anomaly
WITH breaching(monitor, day) AS (
    SELECT 'freshness_check', check_time::DATE FROM freshness_check
    WHERE 'error' IN (load_status, order_date_status)
    UNION ALL SELECT 'volume_anomaly', load_day FROM volume_anomaly WHERE status = 'error'
    UNION ALL SELECT 'orphan_rate', load_day FROM orphan_rate WHERE status = 'error'
    UNION ALL SELECT 'sigma_anomaly', load_day FROM sigma_anomaly WHERE is_anomaly
), starts AS (
    SELECT DISTINCT monitor, day AS first_day FROM breaching today
    WHERE NOT EXISTS (FROM breaching past WHERE past.monitor = today.monitor AND past.day = today.day - 1)
)
SELECT breaching.monitor, first_day, max(day) AS last_day, (last_day - first_day + 1)::INTEGER AS days,
       count(*) AS breaches
FROM breaching ASOF JOIN starts ON breaching.monitor = starts.monitor AND day >= first_day
GROUP BY breaching.monitor, first_day
