-- uses: forecast_input, stage_calendar
SELECT i.series_id AS item_id, c.calendar_date AS sale_date,
       coalesce(f.units_sold, 0) AS actual_units, f.units_sold IS NULL AS is_filled
FROM (SELECT DISTINCT series_id, max(sale_date) OVER () AS last_date FROM forecast_input) i
JOIN stage_calendar c ON c.calendar_date <= i.last_date
LEFT JOIN forecast_input f ON f.series_id = i.series_id AND f.sale_date = c.calendar_date
