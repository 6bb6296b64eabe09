-- uses: star_rows
WITH daily AS (
    SELECT cat_id, sale_date, sum(units_sold)::BIGINT AS total_units_sold,
           sum(revenue_amount_usd)::DECIMAL(31, 4) AS total_revenue_usd
    FROM star_rows
    GROUP BY sale_date, ROLLUP (cat_id)
), grid AS (
    SELECT cat_id, unnest((SELECT list(calendar_date) FROM stage_calendar)) AS calendar_date
    FROM (SELECT cat_id FROM daily UNION SELECT NULL)
)
SELECT g.cat_id, calendar_date, total_units_sold, total_revenue_usd,
       (avg(total_revenue_usd) OVER (
           PARTITION BY g.cat_id ORDER BY calendar_date RANGE INTERVAL 29 DAYS PRECEDING))::DOUBLE
           AS revenue_30d_ma
FROM grid g LEFT JOIN daily d ON d.cat_id IS NOT DISTINCT FROM g.cat_id AND sale_date = calendar_date
