-- uses: star_rows
SELECT date_key, sale_date, cat_id AS category_name, dept_id AS department_name,
       sum(units_sold)::BIGINT AS total_units_sold,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd,
       count(DISTINCT item_id) AS active_item_count,
       avg(sell_price)::DOUBLE AS avg_price, max(sell_price) AS max_price, min(sell_price) AS min_price,
       -- Cents, rounded half away from zero in whole numbers.
       ((sign(total_revenue_usd) * sign(total_units_sold))::INT
        * (((abs(total_revenue_usd) * 10000)::HUGEINT + 50 * abs(total_units_sold))
           // nullif(100 * abs(total_units_sold), 0))::DECIMAL(21, 0)
        * 0.01)::DECIMAL(21, 2) AS avg_revenue_per_unit,
       event_name_1 AS event_name, dayname(sale_date) AS weekday, week_of_year,
       snap_ca, snap_tx, snap_wi
FROM star_rows
GROUP BY date_key, sale_date, cat_id, dept_id, event_name_1, week_of_year, snap_ca, snap_tx, snap_wi
