-- uses: star_rows
SELECT (row_number() OVER (ORDER BY sale_date, store_id, item_id))::INT AS sample_no,
       sale_date, day_name, is_weekend, cat_id, dept_id, item_id, state_id, store_id,
       units_sold, sell_price, revenue_amount_usd
FROM star_rows
WHERE units_sold > 0 AND sell_price IS NOT NULL
QUALIFY sample_no <= 5
