-- uses: stage_sales, stage_prices
SELECT s.id, s.item_id, s.store_id, s.d, s.sale_date, c.wm_yr_wk, s.units_sold, p.sell_price,
       (s.units_sold * p.sell_price::DECIMAL(21, 4))::DECIMAL(21, 4) AS revenue_amount_usd
FROM stage_sales s
LEFT JOIN calendar c ON c.d = s.d
LEFT JOIN stage_prices p
       ON p.store_id = s.store_id AND p.item_id = s.item_id AND p.wm_yr_wk = c.wm_yr_wk
