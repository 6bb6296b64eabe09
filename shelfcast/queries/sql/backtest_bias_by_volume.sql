-- uses: forecast_backtest
SELECT if(baseline_forecast_units < 1, 0,
          10 ** (length(floor(baseline_forecast_units)::BIGINT::VARCHAR) - 1))::BIGINT
           AS min_daily_units,
       count(*) AS evaluated_observations, count(DISTINCT item_id) AS items_evaluated,
       avg(absolute_error) AS mae, sqrt(avg(squared_error)) AS rmse,
       sum(absolute_error) / nullif(sum(actual_units), 0) AS wape,
       fsum(signed_error) / nullif(sum(actual_units), 0) AS bias
FROM forecast_backtest
GROUP BY min_daily_units
