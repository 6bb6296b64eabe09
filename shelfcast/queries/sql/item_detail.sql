-- uses: top_items
SELECT item_id, sale_date, store_id, state_id, units_sold::BIGINT AS total_units_sold,
       revenue_amount_usd::DECIMAL(31, 4) AS total_revenue_usd
FROM star_rows
WHERE item_id = (SELECT item_id FROM top_items WHERE revenue_rank = 1)
