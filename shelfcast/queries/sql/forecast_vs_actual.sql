-- uses: fact_daily_sales, fact_forecast_daily
SELECT date_key, item_key, sale_date AS observation_date, item_id, sum(units_sold)::DOUBLE AS units,
       sum(revenue_amount_usd)::DOUBLE AS revenue_usd, NULL::DOUBLE AS units_lower_95,
       NULL::DOUBLE AS units_upper_95, 'actual' AS series_type
FROM fact_daily_sales
GROUP BY ALL
UNION ALL
SELECT date_key, item_key, forecast_date, item_id, forecast_units, forecast_revenue_usd,
       forecast_units_lower_95, forecast_units_upper_95, 'forecast'
FROM fact_forecast_daily
