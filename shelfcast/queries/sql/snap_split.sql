-- uses: star_rows
SELECT snap_day_type, count(DISTINCT sale_date) AS day_count,
       day_count / (SELECT count(DISTINCT sale_date) FROM star_rows) AS day_share,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd,
       total_revenue_usd::DOUBLE / (SELECT nullif(sum(revenue_amount_usd), 0) FROM star_rows)
           AS revenue_share
FROM star_rows
GROUP BY snap_day_type
