-- uses: star_rows
SELECT *, row_number() OVER ranking AS revenue_rank,
       (sum(revenue_usd) OVER ranking)::DECIMAL(31, 4) AS cumulative_revenue_usd,
       cumulative_revenue_usd::DOUBLE / nullif(sum(revenue_usd) OVER (), 0) AS cumulative_share,
       revenue_rank / count(*) OVER () AS item_share
FROM (
    SELECT item_id, cat_id, coalesce(sum(revenue_amount_usd), 0)::DECIMAL(31, 4) AS revenue_usd
    FROM star_rows
    GROUP BY item_id, cat_id
)
WINDOW ranking AS (ORDER BY revenue_usd DESC, item_id)
