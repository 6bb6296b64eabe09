-- uses: star_rows
SELECT date_key, sale_date, store_id, state_id, count(DISTINCT item_id) AS active_item_count,
       sum(units_sold)::BIGINT AS total_units_sold,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd,
       -- Cents, rounded half away from zero in whole numbers.
       ((sign(total_revenue_usd) * sign(total_units_sold))::INT
        * (((abs(total_revenue_usd) * 10000)::HUGEINT + 50 * abs(total_units_sold))
           // nullif(100 * abs(total_units_sold), 0))::DECIMAL(21, 0)
        * 0.01)::DECIMAL(21, 2) AS avg_revenue_per_unit,
       avg(sell_price)::DOUBLE AS avg_price, dayname(sale_date) AS weekday, is_holiday,
       event_name_1 AS event_name
FROM star_rows
GROUP BY date_key, sale_date, store_id, state_id, is_holiday, event_name_1
