WITH profiles AS (
    SELECT 'sales_train' AS table_name, column_name, figures
    FROM (
        SELECT [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
        FROM (SELECT id, item_id, dept_id, cat_id, store_id, state_id, d FROM sales_train)
    ) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sell_prices', column_name, figures
    FROM (
        SELECT [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
        FROM (SELECT store_id, item_id, wm_yr_wk FROM sell_prices)
    ) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'calendar', column_name, figures
    FROM (
        SELECT [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
        FROM (SELECT weekday, month, year, wm_yr_wk, event_name_1, event_name_2 FROM calendar)
    ) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, figures[1]::BIGINT AS non_null_count,
       figures[2]::BIGINT AS distinct_count, figures[3] AS min_value, figures[4] AS max_value
FROM profiles
