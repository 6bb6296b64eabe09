-- uses: fact_daily_sales, fact_forecast_daily
SELECT coalesce(sale_date, forecast_date) AS observation_date,
       sum(units_sold)::BIGINT AS actual_units,
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS actual_revenue_usd,
       sum(forecast_units) AS forecast_units, sum(forecast_revenue_usd) AS forecast_revenue_usd,
       sum(forecast_units_lower_95) AS forecast_lower_95,
       sum(forecast_units_upper_95) AS forecast_upper_95
FROM (FROM fact_daily_sales UNION ALL BY NAME FROM fact_forecast_daily)
GROUP BY ROLLUP (observation_date)
