-- uses: star_rows
SELECT item_id, cat_id, count(DISTINCT week_start) AS cut_weeks,
       avg(1 - price::DOUBLE / price_before) AS avg_price_cut,
       sum(units) / nullif(sum(units_before), 0) - 1 AS demand_lift
FROM (
    SELECT *, lag(price) OVER weeks AS price_before, lag(units) OVER weeks AS units_before
    FROM (
        SELECT item_id, store_id, cat_id, week_start, max(sell_price) AS price,
               sum(units_sold)::DOUBLE / count(*) AS units
        FROM star_rows
        WHERE sell_price IS NOT NULL
        GROUP BY ALL
    )
    WINDOW weeks AS (PARTITION BY item_id, store_id ORDER BY week_start)
)
WHERE price > 0 AND price <= 0.95 * price_before
GROUP BY item_id, cat_id
