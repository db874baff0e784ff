-- uses: master_orders, gdpr_apply
FROM master_orders WHERE user_master_id IN (SELECT user_master_id FROM gdpr_apply WHERE NOT is_deleted)
