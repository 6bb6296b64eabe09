-- uses: sales_with_prices
SELECT item_id, store_id, sale_date, count(*) AS joined_rows,
       count(DISTINCT p.sell_price) AS distinct_prices,
       (sum(units_sold) - any_value(units_sold))::BIGINT AS extra_units,
       (sum(units_sold * p.sell_price::DECIMAL(21, 4))
        - any_value(revenue_amount_usd))::DECIMAL(31, 4) AS extra_revenue_usd
FROM sales_with_prices JOIN sell_prices p USING (store_id, item_id, wm_yr_wk)
GROUP BY item_id, store_id, sale_date
HAVING count(*) > 1
