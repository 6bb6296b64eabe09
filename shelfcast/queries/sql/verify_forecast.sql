-- uses: forecast_input, forecast_vs_actual
SELECT check_name, observed::BIGINT AS observed,
       CASE WHEN NOT is_gate THEN 'INFO' WHEN observed = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (VALUES
    ('input_clean', true, (SELECT count(*) FROM forecast_input WHERE units_sold < 0)),
    ('horizon_complete', true,
     (SELECT count(*) FROM (SELECT 1 FROM forecast_raw_output GROUP BY series HAVING count(*) <> 28))),
    ('ci_bracket', true,
     (SELECT count(*) FROM forecast_raw_output WHERE NOT forecast BETWEEN lower_bound AND upper_bound)),
    ('fact_floor', true, (SELECT count(*) FROM fact_forecast_daily WHERE forecast_units < 0)),
    ('fact_fk', true, (SELECT count(*) FROM fact_forecast_daily ANTI JOIN sales_train USING (item_id))),
    ('series_type_clean', true,
     (SELECT count(*) FROM forecast_vs_actual WHERE series_type NOT IN ('actual', 'forecast'))),
    ('actual_revenue_parity', true,
     (SELECT count(*) FROM (SELECT sum(revenue_amount_usd)::DOUBLE AS total FROM fact_daily_sales)
      WHERE abs(total - (SELECT sum(revenue_usd) FROM forecast_vs_actual WHERE series_type = 'actual'))
            > abs(total) / 1e6)),
    ('degenerate_ci_series', false,
     (SELECT count(DISTINCT series) FROM forecast_raw_output
      WHERE forecast = lower_bound AND forecast = upper_bound)),
    ('start_offset_days', false,
     (SELECT min(ts)::DATE FROM forecast_raw_output) - (SELECT max(sale_date) + 1 FROM forecast_input))
) gates(check_name, is_gate, observed)
