-- uses: stage_calendar
SELECT md5(day::VARCHAR) AS date_key, day AS calendar_date, d, wm_yr_wk,
       event_name_1, event_type_1, event_name_2, event_type_2, snap_ca, snap_tx, snap_wi,
       year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
       strftime(day, '%b') AS month_name, day(day)::INT AS day_of_month,
       isodow(day)::INT AS day_of_week, strftime(day, '%a') AS day_name,
       weekofyear(day)::INT AS week_of_year, isodow(day) IN (6, 7) AS is_weekend,
       event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL AS is_holiday
FROM (
    SELECT calendar_date AS day FROM stage_calendar
    UNION ALL
    SELECT (SELECT max(calendar_date) FROM stage_calendar) + ahead::INT FROM range(1, 61) r(ahead)
) LEFT JOIN stage_calendar ON calendar_date = day
WHERE day IS NOT NULL
