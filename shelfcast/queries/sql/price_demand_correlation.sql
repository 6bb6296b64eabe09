-- uses: priced_item_weeks
SELECT item_id, cat_id, count(*) AS week_count, min(avg_price) AS min_price,
       max(avg_price) AS max_price,
       if(count(DISTINCT avg_price) > 1 AND count(DISTINCT avg_units_sold) > 1,
          corr(avg_price, avg_units_sold), NULL) AS correlation
FROM priced_item_weeks
GROUP BY item_id, cat_id
