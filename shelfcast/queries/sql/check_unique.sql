SELECT table_name, item_id, store_id, period, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values
FROM (
    SELECT 'sales_train' AS table_name, item_id, store_id, d AS period, sales::DOUBLE AS value
    FROM sales_train
    UNION ALL
    SELECT 'sell_prices', item_id, store_id, wm_yr_wk::VARCHAR, sell_price FROM sell_prices
    UNION ALL
    SELECT 'forecast_raw_output', series, NULL, ts::DATE::VARCHAR, forecast
    FROM forecast_raw_output
    WHERE series IS NOT NULL AND ts IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
