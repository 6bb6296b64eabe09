-- uses: dim_item, dim_store
SELECT check_name, state_id, expected::BIGINT AS expected, actual, actual - expected AS difference,
       if(actual = expected, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'stores_in_state' AS check_name, state_id, coalesce(stores, 0) AS expected,
           count(store_id) AS actual
    FROM (VALUES ('CA', 4), ('TX', 3), ('WI', 3)) planned(state_id, stores)
    FULL JOIN dim_store USING (state_id)
    GROUP BY ALL
    UNION ALL SELECT 'items', NULL, 3049, count(*) FROM dim_item
    UNION ALL SELECT 'categories', NULL, 3, count(DISTINCT cat_id) FROM dim_item
    UNION ALL SELECT 'departments', NULL, 7, count(DISTINCT dept_id) FROM dim_item
    UNION ALL SELECT 'stores', NULL, 10, count(*) FROM dim_store
    UNION ALL SELECT 'states', NULL, 3, count(DISTINCT state_id) FROM dim_store
)
