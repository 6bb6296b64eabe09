SELECT *, epoch(TIMESTAMP '2025-03-07 00:00:00' - last_loaded_at) / 3600 AS age_hours,
       CASE WHEN row_count = 0 OR age_hours > 72 THEN 'error'
            WHEN age_hours > 36 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'calendar' AS table_name, count(*) AS row_count, min(loaded_at) AS first_loaded_at,
           max(loaded_at) AS last_loaded_at
    FROM calendar
    UNION ALL SELECT 'sell_prices', count(*), min(loaded_at), max(loaded_at) FROM sell_prices
    UNION ALL SELECT 'sales_train', count(*), min(loaded_at), max(loaded_at) FROM sales_train
)
