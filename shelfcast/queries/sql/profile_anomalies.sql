-- uses: fact_daily_sales
SELECT date_trunc('month', sale_date)::DATE AS month_start, count(*) AS row_count, rule_name,
       count(*) FILTER (applies) AS anomaly_count,
       ((20000 * anomaly_count + row_count) // (2 * row_count) * 0.01)::DECIMAL(7, 2) AS anomaly_pct
FROM (
    SELECT sale_date,
           unnest(['zero_units', 'unpriced', 'negative_units', 'nonpositive_price',
                   'sold_without_price']) AS rule_name,
           unnest([units_sold = 0, sell_price IS NULL, units_sold < 0, sell_price <= 0,
                   units_sold > 0 AND sell_price IS NULL]) AS applies
    FROM fact_daily_sales
)
GROUP BY month_start, rule_name
