-- uses: star_rows
SELECT (row_number() OVER (ORDER BY revenue DESC, item_id))::INT AS revenue_rank, item_id, cat_id,
       revenue::DECIMAL(31, 4) AS total_revenue_usd,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (SELECT item_id, cat_id, sum(revenue_amount_usd) AS revenue FROM star_rows GROUP BY ALL)
WHERE revenue IS NOT NULL
QUALIFY revenue_rank <= 10
