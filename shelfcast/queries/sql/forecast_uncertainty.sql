-- uses: fact_forecast_daily, dim_item
SELECT item_id, cat_id, count(*) AS forecast_days, sum(f.forecast_units) AS forecast_units,
       sum(forecast_units_upper_95 - f.forecast_units) AS buffer_units,
       sum(forecast_units_upper_95 - forecast_units_lower_95) AS interval_width,
       interval_width / nullif(sum(f.forecast_units), 0) AS relative_width
FROM fact_forecast_daily f LEFT JOIN dim_item USING (item_id)
WHERE forecast_units_lower_95 <= f.forecast_units AND f.forecast_units <= forecast_units_upper_95
GROUP BY item_id, cat_id
