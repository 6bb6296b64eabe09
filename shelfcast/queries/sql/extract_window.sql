WITH days AS (FROM calendar WHERE date BETWEEN '2024-01-01' AND '2025-01-15')
SELECT table_name, slice_key, count(*) AS row_count, sum(value)::DECIMAL(31, 4) AS value_total
FROM (
    SELECT 'calendar' AS table_name, date AS slice_key, wday AS value FROM days
    UNION ALL
    SELECT 'sell_prices', wm_yr_wk::VARCHAR, sell_price FROM sell_prices SEMI JOIN days USING (wm_yr_wk)
    UNION ALL
    SELECT 'sales_train', d, sales FROM sales_train SEMI JOIN days USING (d)
)
GROUP BY table_name, slice_key
