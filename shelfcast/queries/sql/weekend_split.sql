-- uses: star_rows
SELECT day_type, count(DISTINCT sale_date) AS day_count,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd,
       total_revenue_usd::DOUBLE / day_count AS revenue_per_day,
       total_revenue_usd::DOUBLE / (SELECT nullif(sum(revenue_amount_usd), 0) FROM star_rows)
           AS revenue_share
FROM star_rows
GROUP BY day_type
