-- uses: star_rows
SELECT state AS state_id, category AS cat_id,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd,
       sum(units_sold)::BIGINT AS total_units_sold, count(DISTINCT store_id) AS active_stores,
       max(sale_date) AS latest_sale_date,
       count(DISTINCT item_id) FILTER (sale_date = last_date) AS active_items
FROM (
    SELECT *, max(sale_date) OVER (PARTITION BY state, category) AS last_date
    FROM (
        SELECT *, unnest([state_id, state_id, NULL, NULL]) AS state,
               unnest([cat_id, NULL, cat_id, NULL]) AS category
        FROM star_rows
    )
)
GROUP BY state, category
