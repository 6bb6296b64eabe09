-- uses: fact_daily_sales
SELECT item_id, store_id, min(sale_date) AS start_date, max(sale_date) AS end_date, status,
       count(*) AS fact_rows, count(*) FILTER (units_sold > 0) AS selling_days,
       sum(units_sold)::BIGINT AS total_units_sold
FROM (
    SELECT *,
           CASE WHEN sell_price IS NOT NULL THEN 'on_shelf'
                WHEN count(sell_price) OVER pair = 0 THEN 'never_stocked'
                WHEN count(sell_price) OVER so_far = 0 THEN 'not_launched'
                WHEN count(sell_price) OVER so_far = count(sell_price) OVER pair THEN 'discontinued'
                ELSE 'gap' END AS status,
           if(sell_price IS NULL, count(sell_price) OVER so_far,
              count(*) OVER so_far - count(sell_price) OVER so_far) AS others_before
    FROM fact_daily_sales
    WINDOW pair AS (PARTITION BY item_id, store_id),
           so_far AS (PARTITION BY item_id, store_id ORDER BY sale_date)
)
GROUP BY item_id, store_id, status, others_before
