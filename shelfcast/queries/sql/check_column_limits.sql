WITH cells AS (
    SELECT 'calendar' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sell_prices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sell_prices)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_train', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_train)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
), limits AS (
    SELECT table_name, rule, unnest(names) AS column_name, unnest(lengths) AS max_length
    FROM (VALUES
        ('calendar', 'missing', ['date', 'wm_yr_wk', 'weekday', 'wday', 'month', 'year', 'd',
                                 'snap_ca', 'snap_tx', 'snap_wi'], []),
        ('calendar', 'too_long', ['weekday', 'd', 'event_name_1', 'event_type_1', 'event_name_2',
                                  'event_type_2'], [10, 10, 50, 20, 50, 20]),
        ('sell_prices', 'missing', ['store_id', 'item_id', 'wm_yr_wk', 'sell_price'], []),
        ('sell_prices', 'too_long', ['store_id', 'item_id'], [10, 20]),
        ('sales_train', 'missing', ['id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id'], []),
        ('sales_train', 'too_long', ['id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id'],
         [50, 20, 20, 20, 10, 5])
    ) declared(table_name, rule, names, lengths)
)
SELECT table_name, count(name) AS row_count, rule || '(' || column_name || ')' AS rule_name,
       count(name) FILTER (if(rule = 'missing', coalesce(text, '') = '', length(text) > max_length))
           AS anomaly_count,
       ((20000 * anomaly_count + row_count) // nullif(2 * row_count, 0) * 0.01)::DECIMAL(7, 2)
           AS anomaly_pct
FROM limits LEFT JOIN cells ON source = table_name AND name = column_name
GROUP BY table_name, rule, column_name
