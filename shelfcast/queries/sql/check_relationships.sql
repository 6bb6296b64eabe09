SELECT relationship, orphan_value, count(*) AS row_count
FROM (
    SELECT 'sales_day' AS relationship, d AS orphan_value FROM sales_train ANTI JOIN calendar USING (d)
    UNION ALL
    SELECT 'price_week', wm_yr_wk::VARCHAR FROM sell_prices ANTI JOIN calendar USING (wm_yr_wk)
    UNION ALL
    SELECT 'price_item', item_id FROM sell_prices ANTI JOIN sales_train USING (item_id)
    UNION ALL
    SELECT 'price_store', store_id FROM sell_prices ANTI JOIN sales_train USING (store_id)
    UNION ALL
    SELECT 'forecast_item', series FROM forecast_raw_output ANTI JOIN sales_train ON item_id = series
)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
