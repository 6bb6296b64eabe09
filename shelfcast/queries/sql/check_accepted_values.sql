SELECT table_name, column_name, value AS bad_value, count(*) AS row_count
FROM (
    SELECT 'sales_train' AS table_name, unnest(['cat_id', 'state_id']) AS column_name,
           unnest([cat_id, state_id]) AS value
    FROM sales_train
    UNION ALL
    SELECT 'calendar', unnest(['event_type_1', 'event_type_2', 'snap_ca', 'snap_tx', 'snap_wi']),
           unnest([event_type_1, event_type_2, snap_ca::VARCHAR, snap_tx::VARCHAR, snap_wi::VARCHAR])
    FROM calendar
)
WHERE CASE WHEN column_name = 'cat_id' THEN value NOT IN ('FOODS', 'HOUSEHOLD', 'HOBBIES')
           WHEN column_name = 'state_id' THEN value NOT IN ('CA', 'TX', 'WI')
           WHEN column_name LIKE 'snap%' THEN value NOT IN ('0', '1')
           ELSE value NOT IN ('Sporting', 'Cultural', 'National', 'Religious')
      END
GROUP BY ALL
