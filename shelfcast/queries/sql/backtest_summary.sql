-- uses: forecast_backtest
SELECT if(grouping(horizon_day) = 1, 'overall', 'horizon') AS aggregation_level, horizon_day,
       count(*) AS evaluated_observations,
       count(DISTINCT forecast_origin_date) AS forecast_origins,
       count(DISTINCT item_id) AS items_evaluated, avg(absolute_error) AS mae,
       sqrt(avg(squared_error)) AS rmse,
       sum(absolute_error) / nullif(sum(actual_units), 0) AS wape,
       fsum(signed_error) / nullif(sum(actual_units), 0) AS bias
FROM forecast_backtest
GROUP BY ROLLUP (horizon_day)
