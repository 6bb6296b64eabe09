-- uses: fact_daily_sales
SELECT date_key, sum(units_sold)::BIGINT AS total_units_sold,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd,
       count(DISTINCT item_id) FILTER (units_sold > 0) AS active_item_count,
       count(DISTINCT store_id) FILTER (units_sold > 0) AS active_store_count
FROM fact_daily_sales
GROUP BY date_key
