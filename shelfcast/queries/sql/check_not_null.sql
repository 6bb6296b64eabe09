SELECT DISTINCT 'stage_sales' AS table_name, 'sale_date' AS column_name, item_id, store_id, d AS period
FROM sales_train ANTI JOIN calendar USING (d)
UNION ALL
SELECT 'forecast_raw_output', column_name, series, NULL, ts::DATE::VARCHAR
FROM (
    SELECT *, unnest(['series', 'ts', 'forecast', 'lower_bound', 'upper_bound']) AS column_name,
           unnest([series IS NULL, ts IS NULL, forecast IS NULL, lower_bound IS NULL,
                   upper_bound IS NULL]) AS is_missing
    FROM forecast_raw_output
)
WHERE is_missing
