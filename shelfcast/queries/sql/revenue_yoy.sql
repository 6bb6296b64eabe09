-- uses: star_rows
WITH monthly AS (
    SELECT cat_id, month_start, sum(revenue_amount_usd)::DECIMAL(31, 4) AS revenue
    FROM star_rows
    GROUP BY month_start, ROLLUP (cat_id)
)
SELECT m.cat_id, m.month_start, m.revenue AS revenue_usd, p.revenue AS revenue_py_usd,
       if(m.revenue IS NULL AND p.revenue IS NULL, NULL,
          coalesce(m.revenue, 0) - coalesce(p.revenue, 0))::DECIMAL(31, 4) AS yoy_usd,
       yoy_usd::DOUBLE / nullif(p.revenue, 0) AS yoy_pct
FROM monthly m
LEFT JOIN monthly p
       ON p.cat_id IS NOT DISTINCT FROM m.cat_id AND p.month_start = m.month_start - INTERVAL 1 YEAR
