-- uses: star_rows
SELECT if(grouping(dept_id) = 1, 'category', 'department') AS level, cat_id, dept_id,
       (avg(sell_price) FILTER (sell_price > 0))::DOUBLE AS avg_selling_price,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd
FROM star_rows
GROUP BY cat_id, ROLLUP (dept_id)
