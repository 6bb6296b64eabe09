SELECT table_name, total_rows, unique_keys, if(total_rows = unique_keys, 'PASS', 'FAIL') AS status,
       item_count, store_count, period_count, item_count * store_count * period_count AS possible_rows,
       ((20000 * total_rows + possible_rows) // nullif(2 * possible_rows, 0) * 0.01)::DECIMAL(21, 2)
           AS coverage_pct
FROM (
    SELECT 'sales_train' AS table_name, count(*) AS total_rows,
           count(DISTINCT (item_id, store_id, d)) AS unique_keys, count(DISTINCT item_id) AS item_count,
           count(DISTINCT store_id) AS store_count, count(DISTINCT d) AS period_count
    FROM sales_train
    UNION ALL
    SELECT 'sell_prices', count(*), count(DISTINCT (item_id, store_id, wm_yr_wk)),
           count(DISTINCT item_id), count(DISTINCT store_id), count(DISTINCT wm_yr_wk)
    FROM sell_prices
)
