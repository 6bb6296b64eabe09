-- uses: star_rows
SELECT CASE grouping(cat_id, dept_id, item_id)
           WHEN 0 THEN 'item' WHEN 1 THEN 'department' WHEN 3 THEN 'category' ELSE 'total'
       END AS level,
       cat_id, dept_id, item_id, sum(units_sold)::BIGINT AS total_units_sold,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd,
       total_revenue_usd::DOUBLE / (SELECT nullif(sum(revenue_amount_usd), 0) FROM star_rows)
           AS revenue_share
FROM star_rows
GROUP BY ROLLUP (cat_id, dept_id, item_id)
HAVING count(*) > 0
