-- uses: forecast_backtest, dim_item, dim_calendar
SELECT segment_type, segment, count(*) AS evaluated_observations, favg(signed_error) AS mean_error,
       avg(absolute_error) AS mae, sqrt(avg(squared_error)) AS rmse,
       sum(absolute_error) / nullif(sum(actual_units), 0) AS wape,
       fsum(signed_error) / nullif(sum(actual_units), 0) AS bias,
       sum(absolute_error) / (SELECT nullif(sum(absolute_error), 0) FROM forecast_backtest)
           AS error_share
FROM (
    SELECT b.*, unnest(['category', 'department', 'origin', 'holiday']) AS segment_type,
           unnest([cat_id, dept_id, forecast_origin_date::VARCHAR, is_holiday::VARCHAR]) AS segment
    FROM forecast_backtest b
    JOIN dim_item USING (item_id)
    JOIN dim_calendar ON calendar_date = forecast_date
)
GROUP BY segment_type, segment
