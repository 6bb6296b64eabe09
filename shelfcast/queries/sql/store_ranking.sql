-- uses: star_rows
SELECT *, row_number() OVER ranking AS units_rank,
       total_units_sold / nullif(sum(total_units_sold) OVER (), 0) AS units_share,
       sum(total_units_sold) OVER ranking / nullif(sum(total_units_sold) OVER (), 0)
           AS cumulative_share
FROM (
    SELECT store_id, state_id, sum(units_sold)::BIGINT AS total_units_sold,
           sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd
    FROM star_rows
    GROUP BY store_id, state_id
)
WINDOW ranking AS (ORDER BY total_units_sold DESC, store_id)
