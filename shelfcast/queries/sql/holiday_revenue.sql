-- uses: star_rows
SELECT (row_number() OVER (ORDER BY sum(revenue_amount_usd) DESC, event_name_1 NULLS LAST))::INT
           AS revenue_rank,
       event_name_1 AS event_name, count(DISTINCT sale_date) AS day_count,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS holiday_revenue_usd
FROM star_rows
WHERE is_holiday
GROUP BY event_name_1
HAVING count(revenue_amount_usd) > 0
QUALIFY revenue_rank <= 10
