-- uses: fact_daily_sales
SELECT rule_name, item_id, store_id, sale_date, units_sold, sell_price
FROM (
    SELECT *, unnest(['negative_units', 'nonpositive_price', 'sold_without_price']) AS rule_name,
           unnest([units_sold < 0, sell_price <= 0, units_sold > 0 AND sell_price IS NULL]) AS is_broken
    FROM fact_daily_sales
)
WHERE is_broken
