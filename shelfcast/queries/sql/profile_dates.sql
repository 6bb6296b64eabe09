WITH dated_sales AS (SELECT store_id, date::DATE AS day FROM sales_train JOIN calendar USING (d)),
dated AS (
    SELECT 'calendar' AS source, NULL::VARCHAR AS store_id, date::DATE AS day FROM calendar
    UNION ALL SELECT 'sales', NULL, day FROM dated_sales
    UNION ALL SELECT 'store', store_id, day FROM dated_sales
    UNION ALL SELECT 'forecast', NULL, ts::DATE FROM forecast_raw_output WHERE ts IS NOT NULL
)
SELECT source, store_id, count(*) AS row_count, min(day) AS min_date, max(day) AS max_date,
       count(DISTINCT day) AS distinct_days, max_date - min_date + 1 AS expected_days,
       distinct_days < expected_days AS has_gaps, greatest(max(jump) - 1, 0) AS longest_gap_days
FROM (SELECT *, day - lag(day) OVER (PARTITION BY source, store_id ORDER BY day) AS jump FROM dated)
GROUP BY source, store_id
