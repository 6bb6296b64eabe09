-- uses: priced_item_weeks
SELECT *, (ntile(4) OVER (PARTITION BY item_id ORDER BY avg_price, week_start))::INT AS price_bucket,
       avg_price::DOUBLE / nullif(lag(avg_price) OVER weeks, 0) - 1 AS price_change_pct,
       avg_units_sold / nullif(lag(avg_units_sold) OVER weeks, 0) - 1 AS demand_change_pct
FROM priced_item_weeks
WINDOW weeks AS (PARTITION BY item_id ORDER BY week_start)
