-- uses: star_rows
SELECT state_id, sale_date, sum(revenue_amount_usd)::DECIMAL(31, 4) AS revenue_usd,
       (sum(sum(revenue_amount_usd)) OVER (
           PARTITION BY state_id, year(sale_date) ORDER BY sale_date))::DECIMAL(31, 4)
           AS revenue_ytd_usd
FROM star_rows
GROUP BY sale_date, ROLLUP (state_id)
