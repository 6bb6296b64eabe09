-- uses: fact_daily_sales, dim_item, dim_store, dim_calendar, fiscal_weeks
SELECT f.item_id, f.store_id, sale_date, units_sold, sell_price, revenue_amount_usd,
       dept_id, cat_id, state_id, c.*, week_start, previous_week_start,
       date_trunc('month', sale_date)::DATE AS month_start,
       if(is_weekend, 'Weekend', 'Weekday') AS day_type,
       1 IN (snap_ca, snap_tx, snap_wi) AS is_snap_day,
       if(1 IN (snap_ca, snap_tx, snap_wi), 'SNAP Day', 'Non-SNAP Day') AS snap_day_type
FROM fact_daily_sales f
JOIN dim_item i ON i.item_key = f.item_key
JOIN dim_store s ON s.store_key = f.store_key
JOIN dim_calendar c ON c.date_key = f.date_key
JOIN fiscal_weeks w ON w.wm_yr_wk = c.wm_yr_wk
