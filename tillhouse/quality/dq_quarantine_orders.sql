-- uses: order_test_failures
SELECT * EXCLUDE (row_no) FROM (
    SELECT row_no, order_master_id, product_category, order_date, original_price, original_final_price,
           discount_percentage, source_loaded_at,
           string_agg(test, ',' ORDER BY test) AS failed_tests, count(*)::INTEGER AS failure_count
    FROM order_test_failures UNPIVOT (failed FOR test IN (COLUMNS('.*:.*')))
    WHERE failed
    GROUP BY ALL
)
