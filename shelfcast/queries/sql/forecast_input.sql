-- uses: stage_sales
SELECT item_id AS series_id, sale_date, sum(units_sold)::BIGINT AS units_sold
FROM stage_sales
WHERE sale_date IS NOT NULL
GROUP BY item_id, sale_date
