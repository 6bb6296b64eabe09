-- uses: star_rows
SELECT item_id, store_id, sale_date, cat_id, dept_id, state_id, day_type, is_snap_day,
       snap_day_type, is_holiday, units_sold, sell_price, revenue_amount_usd
FROM star_rows
WHERE sale_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
  AND state_id IN ('CA', 'TX') AND cat_id IN ('FOODS', 'HOUSEHOLD')
