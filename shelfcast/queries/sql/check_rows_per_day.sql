-- uses: stage_calendar, stage_sales
WITH lives AS (
    SELECT min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM stage_sales
    GROUP BY item_id, store_id
)
SELECT *, if(series_present = series_expected AND series_present > 0, 'OK', 'SHORT') AS status
FROM (
    SELECT calendar_date AS sale_date, d,
           (SELECT count(*) FROM sales_train s WHERE s.d = c.d) AS landed_rows,
           (SELECT count(*) FROM stage_sales s WHERE s.d = c.d) AS series_present,
           (SELECT count(*) FROM lives WHERE calendar_date BETWEEN first_date AND last_date)
               AS series_expected
    FROM stage_calendar c
)
