-- uses: sales_with_prices
SELECT md5(item_id || '-' || store_id || '-' || sale_date::VARCHAR) AS sale_key,
       md5(item_id) AS item_key, md5(store_id) AS store_key, md5(sale_date::VARCHAR) AS date_key,
       item_id, store_id, sale_date, units_sold, sell_price, revenue_amount_usd
FROM sales_with_prices
WHERE sale_date IS NOT NULL
