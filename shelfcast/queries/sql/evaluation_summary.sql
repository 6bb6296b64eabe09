-- uses: forecast_evaluation
SELECT if(grouping(item_id) = 1, 'overall', 'item') AS aggregation_level, item_id,
       count(*) AS evaluated_observations, avg(absolute_error) AS mae,
       sqrt(avg(squared_error)) AS rmse,
       sum(absolute_error) / nullif(sum(actual_units), 0) AS wape,
       fsum(signed_error) / nullif(sum(actual_units), 0) AS bias
FROM forecast_evaluation
GROUP BY ROLLUP (item_id)
