-- uses: monitor_readings
SELECT * EXCLUDE (previous),
       CASE WHEN status = 'error' THEN if(previous = 'error', 'ONGOING', 'RAISED')
            WHEN previous = 'error' THEN 'CLEARED' END AS alert
FROM (SELECT *, lag(status) OVER (PARTITION BY monitor, subject ORDER BY run_at) AS previous FROM monitor_readings)
