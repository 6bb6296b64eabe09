-- uses: star_rows
SELECT *,
       (avg_price - lag(avg_price) OVER (PARTITION BY cat_id, dept_id ORDER BY week_start))
           ::DECIMAL(11, 4) AS price_change
FROM (
    SELECT cat_id, dept_id, week_start, sum(units_sold)::BIGINT AS total_units_sold,
           sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd,
           -- Ten-thousandths, rounded half away from zero in whole numbers.
           (sign(sum(sell_price))::INT
            * (((abs(sum(sell_price)) * 20000)::HUGEINT + count(sell_price))
               // nullif(2 * count(sell_price), 0))::BIGINT * 0.0001)::DECIMAL(10, 4) AS avg_price
    FROM star_rows
    GROUP BY cat_id, dept_id, week_start
)
