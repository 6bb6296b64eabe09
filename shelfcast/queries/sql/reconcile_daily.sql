-- uses: fact_daily_sales
SELECT sale_date, raw_rows, fact_rows,
       ((20000 * fact_rows + raw_rows) // (2 * raw_rows) * 0.01)::DECIMAL(7, 2) AS coverage_pct,
       if(fact_rows >= 0.95 * raw_rows, 'PASS', 'FAIL') AS status
FROM (SELECT date::DATE AS sale_date, count(*) AS raw_rows FROM sales_train JOIN calendar USING (d) GROUP BY ALL)
JOIN (SELECT sale_date, count(*) AS fact_rows FROM fact_daily_sales GROUP BY ALL) USING (sale_date)
