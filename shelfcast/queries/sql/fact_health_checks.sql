-- uses: fact_daily_sales, dim_calendar
WITH measured (check_name, expected_min, expected_max, part, whole) AS (
    SELECT 'date_lag_days', NULL, 1, (SELECT max(date::DATE) FROM calendar) - max(sale_date), 100
    FROM fact_daily_sales
    UNION ALL
    SELECT 'null_price_pct', 25, 75, count(*) - count(sell_price), count(*) FROM fact_daily_sales
    UNION ALL
    SELECT 'row_coverage_pct', 95, NULL, count(*), (SELECT count(*) FROM stage_sales)
    FROM fact_daily_sales
    UNION ALL
    SELECT 'weekend_pct', 27, 30, count(*) FILTER (is_weekend), count(*) FROM dim_calendar
    UNION ALL
    SELECT 'negative_unit_rows', NULL, 0, count(*) FILTER (units_sold < 0), 100 FROM fact_daily_sales
)
SELECT check_name, expected_min, expected_max,
       ((20000 * part + whole) // nullif(2 * whole, 0) * 0.01)::DECIMAL(21, 2) AS actual,
       CASE WHEN actual < expected_min OR actual > expected_max
            THEN if(check_name = 'weekend_pct', 'WARN', 'FAIL') ELSE 'PASS' END AS status
FROM measured
