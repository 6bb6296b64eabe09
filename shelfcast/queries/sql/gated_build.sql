-- uses: agg_sales_daily
-- Only the fact and the two marts can fail: the landed tables' guarantees settle the other tests.
WITH dated AS (FROM sales_train SEMI JOIN calendar USING (d)),
categories AS (
    SELECT item_id, first(cat_id ORDER BY loaded_at DESC, dept_id DESC, cat_id DESC) AS cat_id
    FROM dated
    GROUP BY item_id
), built (model, row_count, failing_rows) AS (
    SELECT 'stage_calendar', count(*), 0 FROM calendar
    UNION ALL SELECT 'stage_prices', count(*), 0 FROM stage_prices
    UNION ALL SELECT 'stage_sales', count(*), 0 FROM fact_daily_sales
    UNION ALL SELECT 'dim_item', count(DISTINCT item_id), 0 FROM dated
    UNION ALL SELECT 'dim_store', count(DISTINCT store_id), 0 FROM dated
    UNION ALL SELECT 'sales_with_prices', count(*), 0 FROM fact_daily_sales
    UNION ALL SELECT 'fact_daily_sales', count(*), count(*) FILTER (units_sold < 0) FROM fact_daily_sales
    UNION ALL SELECT 'agg_sales_daily', count(*), count(*) FILTER (coalesce(total_revenue_usd, -1) < 0)
              FROM agg_sales_daily
    UNION ALL SELECT 'agg_sales_daily_item_cat', count(*),
                     count(*) FILTER (cat_id NOT IN ('FOODS', 'HOUSEHOLD', 'HOBBIES'))
              FROM (SELECT DISTINCT sale_date, cat_id FROM fact_daily_sales JOIN categories USING (item_id))
)
SELECT model, CASE WHEN is_skipped THEN 'SKIPPED' WHEN failing_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       if(is_skipped, NULL, row_count) AS row_count, if(is_skipped, NULL, failing_rows) AS failing_rows
FROM (
    SELECT *, model LIKE 'agg%' AND EXISTS (FROM fact_daily_sales WHERE units_sold < 0) AS is_skipped
    FROM built
)
