-- uses: fact_forecast_daily, forecast_input, dim_item
SELECT item_id, forecast_date, cat_id, forecast_units, forecast_units_lower_95 AS lower_ci_95,
       forecast_units_upper_95 AS upper_ci_95, units_sold AS actual_units,
       units_sold - forecast_units AS error, abs(units_sold - forecast_units) AS abs_error,
       if(units_sold > 0, abs_error / units_sold, NULL) AS percentage_error,
       coalesce(lower_ci_95 <= units_sold AND units_sold <= upper_ci_95, false)::INT AS in_ci_95
FROM fact_forecast_daily
JOIN dim_item USING (item_id)
LEFT JOIN forecast_input ON series_id = item_id AND sale_date = forecast_date
