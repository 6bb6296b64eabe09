-- uses: star_rows
WITH weekly AS (
    SELECT cat_id, dept_id, item_id, week_start, previous_week_start,
           sum(units_sold)::BIGINT AS units, sum(revenue_amount_usd)::DECIMAL(31, 4) AS revenue,
           avg(sell_price)::DOUBLE AS avg_price
    FROM star_rows
    GROUP BY ALL
    HAVING count(sell_price) > 0
), ranked AS (
    SELECT *, 'top' AS side,
           row_number() OVER (PARTITION BY cat_id, week_start ORDER BY revenue DESC, item_id) AS place
    FROM weekly
    UNION ALL
    SELECT *, 'bottom', row_number() OVER (PARTITION BY cat_id, week_start ORDER BY revenue, item_id)
    FROM weekly
)
SELECT r.cat_id, r.week_start, side, place::INT AS revenue_rank, r.item_id, r.dept_id,
       r.units AS units_sold, r.revenue AS revenue_usd, r.avg_price,
       (r.revenue - p.revenue)::DECIMAL(31, 4) AS revenue_change_usd
FROM ranked r LEFT JOIN weekly p ON p.item_id = r.item_id AND p.week_start = r.previous_week_start
WHERE place <= 10
