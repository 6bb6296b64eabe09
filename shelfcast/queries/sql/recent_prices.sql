-- uses: fact_daily_sales
SELECT item_id, count(*) AS price_rows, avg(sell_price)::DOUBLE AS avg_recent_price
FROM fact_daily_sales
WHERE sell_price IS NOT NULL AND sale_date >= (SELECT max(sale_date) - 28 FROM fact_daily_sales)
GROUP BY item_id
