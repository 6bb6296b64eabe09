-- uses: recent_prices
SELECT md5(series || '-' || day::VARCHAR) AS forecast_key, md5(series) AS item_key,
       md5(day::VARCHAR) AS date_key, series AS item_id, day AS forecast_date,
       if(forecast < 0, 0, forecast) AS forecast_units,
       if(revenue <= 0, 0, revenue) AS forecast_revenue_usd,
       if(lower_bound < 0, 0, lower_bound) AS forecast_units_lower_95,
       if(upper_bound < 0, 0, upper_bound) AS forecast_units_upper_95
FROM (
    SELECT r.*, ts::DATE AS day, forecast * coalesce(avg_recent_price, 0) AS revenue
    FROM forecast_raw_output r LEFT JOIN recent_prices ON item_id = series
    WHERE series IS NOT NULL AND ts IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY series, day
    ORDER BY forecast DESC NULLS LAST, lower_bound DESC NULLS LAST, upper_bound DESC NULLS LAST) = 1
