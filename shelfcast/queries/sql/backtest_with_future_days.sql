-- uses: forecast_input, dim_calendar
WITH origins AS (
    SELECT calendar_date AS origin
    FROM dim_calendar
    QUALIFY (calendar_date - min(calendar_date) OVER ()) % 28 = 0
        AND calendar_date + 28 <= max(calendar_date) OVER ()
        AND lag(calendar_date, 28) OVER (ORDER BY calendar_date) = calendar_date - 28
), baselines AS (
    SELECT item_id, origin, unnest(range(1, 29))::INT AS horizon_day,
           (SELECT coalesce(sum(units_sold), 0) / 28 FROM forecast_input
            WHERE series_id = item_id AND sale_date BETWEEN origin - 28 AND origin - 1) AS baseline
    FROM (
        SELECT series_id AS item_id, unnest((SELECT list(origin) FROM origins)) AS origin
        FROM (SELECT DISTINCT series_id FROM forecast_input)
    )
)
SELECT item_id, origin AS forecast_origin_date, horizon_day, calendar_date AS forecast_date,
       coalesce(units_sold, 0) AS actual_units, baseline AS baseline_forecast_units,
       abs(actual_units - baseline) AS absolute_error,
       pow(actual_units - baseline, 2) AS squared_error, actual_units - baseline AS signed_error,
       absolute_error / nullif(actual_units, 0) AS absolute_percentage_error,
       signed_error / nullif(actual_units, 0) AS signed_percentage_error
FROM baselines
JOIN dim_calendar ON calendar_date = origin + horizon_day
LEFT JOIN forecast_input ON series_id = item_id AND sale_date = calendar_date
