WITH held AS (
    SELECT 'raw' AS source, user_id, loaded_at FROM raw_ecommerce_data
    UNION ALL SELECT 'regional', user_id, loaded_at FROM raw_regional_data
    UNION ALL SELECT 'event', user_id, loaded_at FROM order_status_events
)
SELECT request_id, count(*) FILTER (source = 'raw') AS raw_rows,
       count(*) FILTER (source = 'regional') AS regional_rows, count(*) FILTER (source = 'event') AS event_rows,
       count(*) FILTER (loaded_at > requested_at) AS rows_after_request,
       CASE WHEN request.user_id IS NULL THEN 'NO_USER_ID' WHEN count(source) = 0 THEN 'NOT_FOUND'
            ELSE 'MASKED' END AS outcome
FROM gdpr_deleted_users request
LEFT JOIN held ON trim(upper(request.user_id), ' ') = trim(upper(held.user_id), ' ')
GROUP BY request_id, request.user_id
