WITH numbers AS (
    SELECT 'sales' AS name, sales::DOUBLE AS value FROM sales_train
    UNION ALL SELECT 'sell_price', sell_price FROM sell_prices
    UNION ALL SELECT 'forecast', forecast FROM forecast_raw_output
    UNION ALL SELECT 'lower_bound', lower_bound FROM forecast_raw_output
    UNION ALL SELECT 'upper_bound', upper_bound FROM forecast_raw_output
)
SELECT table_name, column_name, count(name) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (value < 0) AS negative_count, count(*) FILTER (value = 0) AS zero_count,
       ((20000 * null_count + row_count) // nullif(2 * row_count, 0) * 0.01)::DECIMAL(7, 2) AS null_pct,
       ((20000 * (negative_count + zero_count) + row_count) // nullif(2 * row_count, 0) * 0.01)
           ::DECIMAL(7, 2) AS nonpositive_pct,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM (VALUES
    ('sales_train', 'sales'), ('sell_prices', 'sell_price'), ('forecast_raw_output', 'forecast'),
    ('forecast_raw_output', 'lower_bound'), ('forecast_raw_output', 'upper_bound')
) profiled(table_name, column_name)
LEFT JOIN numbers ON name = column_name
GROUP BY table_name, column_name
