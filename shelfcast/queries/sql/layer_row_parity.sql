-- uses: stage_calendar, fact_forecast_daily
SELECT *, downstream_rows - upstream_rows AS difference, if(difference = 0, 'OK', 'MISMATCH') AS status
FROM (VALUES
    ('calendar_staging', (SELECT count(*) FROM calendar), (SELECT count(*) FROM stage_calendar)),
    ('prices_staging', (SELECT count(*) FROM sell_prices), (SELECT count(*) FROM stage_prices)),
    ('sales_staging', (SELECT count(*) FROM sales_train), (SELECT count(*) FROM stage_sales)),
    ('sales_pricing', (SELECT count(*) FROM stage_sales), (SELECT count(*) FROM sales_with_prices)),
    ('sales_fact', (SELECT count(*) FROM sales_with_prices), (SELECT count(*) FROM fact_daily_sales)),
    ('forecast_fact', (SELECT count(*) FROM forecast_raw_output),
     (SELECT count(*) FROM fact_forecast_daily))
) steps(step, upstream_rows, downstream_rows)
