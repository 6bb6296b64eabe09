-- uses: score_forecast, stage_calendar, fiscal_weeks
SELECT cat_id, week_start, count(*) AS observations, avg(abs_error) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error,
       sum(abs_error) / nullif(sum(actual_units), 0) AS wape,
       sum(error) / nullif(sum(actual_units), 0) AS bias, avg(percentage_error) AS mape,
       100 * avg(in_ci_95) AS coverage_pct
FROM score_forecast
JOIN stage_calendar ON calendar_date = forecast_date
JOIN fiscal_weeks USING (wm_yr_wk)
WHERE actual_units IS NOT NULL AND forecast_units IS NOT NULL
GROUP BY CUBE (cat_id, week_start)
HAVING count(*) > 0
