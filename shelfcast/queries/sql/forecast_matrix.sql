-- uses: forecast_vs_actual, dim_item
SELECT if(grouping(cat_id) = 1, 'total', 'category') AS level, cat_id,
       sum(units) FILTER (series_type = 'actual') AS actual_units,
       sum(revenue_usd) FILTER (series_type = 'actual') AS actual_revenue_usd,
       sum(units) FILTER (series_type = 'forecast') AS forecast_units,
       sum(revenue_usd) FILTER (series_type = 'forecast') AS forecast_revenue_usd,
       sum(units) AS total_units, sum(revenue_usd) AS total_revenue_usd
FROM forecast_vs_actual LEFT JOIN dim_item USING (item_id)
GROUP BY ROLLUP (cat_id)
