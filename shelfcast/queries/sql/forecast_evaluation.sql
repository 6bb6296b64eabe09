-- uses: forecast_input
SELECT * EXCLUDE (e), abs(e) AS absolute_error, e * e AS squared_error, e AS signed_error,
       abs(e) / nullif(actual_units, 0) AS absolute_percentage_error,
       e / nullif(actual_units, 0) AS signed_percentage_error
FROM (
    SELECT t.series_id AS item_id, t.sale_date AS evaluation_date, t.units_sold AS actual_units,
           avg(h.units_sold) AS baseline_forecast_units, t.units_sold - avg(h.units_sold) AS e
    FROM forecast_input t
    JOIN forecast_input h
      ON h.series_id = t.series_id AND h.sale_date BETWEEN t.sale_date - 28 AND t.sale_date - 1
    GROUP BY t.series_id, t.sale_date, t.units_sold
)
