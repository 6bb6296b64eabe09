-- uses: star_rows
SELECT state_id, effect, effect_value, count(*) AS day_count, avg(units) AS avg_units_sold,
       avg(revenue)::DOUBLE AS avg_revenue_usd
FROM (
    SELECT *, unnest(['weekday', 'week_of_year', 'holiday', 'snap']) AS effect,
           unnest([day_name, week_of_year::VARCHAR, is_holiday::VARCHAR, (flag = 1)::VARCHAR])
               AS effect_value
    FROM (
        SELECT state_id, sale_date, day_name, week_of_year, is_holiday,
               CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi END
                   AS flag,
               sum(units_sold) AS units, sum(revenue_amount_usd) AS revenue
        FROM star_rows
        GROUP BY ALL
    )
)
WHERE effect_value IS NOT NULL
GROUP BY state_id, effect, effect_value
