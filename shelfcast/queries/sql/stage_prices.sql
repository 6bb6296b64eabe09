SELECT store_id, item_id, wm_yr_wk, sell_price
FROM sell_prices
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, wm_yr_wk ORDER BY loaded_at DESC, sell_price DESC) = 1
