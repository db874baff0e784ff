-- uses: master_users
WITH requested AS (
    SELECT trim(upper(user_id), ' ') AS clean_id, first(deleted_reason ORDER BY requested_at, request_id) AS reason
    FROM gdpr_deleted_users GROUP BY clean_id
)
SELECT master_users.* REPLACE (
    if(clean_id IS NULL, source_user_id, NULL) AS source_user_id,
    clean_id IS NOT NULL AS is_deleted,
    if(clean_id IS NULL, NULL, TIMESTAMP '2025-01-01') AS deleted_at,
    reason AS deleted_reason)
FROM master_users LEFT JOIN requested ON source_user_id = clean_id
