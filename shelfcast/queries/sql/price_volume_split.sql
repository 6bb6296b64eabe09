-- uses: star_rows
WITH monthly AS (
    SELECT cat_id, item_id, month_start, sum(units_sold) AS q, sum(revenue_amount_usd) AS r
    FROM star_rows
    WHERE sell_price IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT cat_id, month_start, m.q IS NOT NULL AS is_present,
           coalesce(m.r, 0) AS r1, coalesce(p.r, 0) AS r0,
           -- Cents, rounded half away from zero in whole numbers.
           CASE WHEN m.q > 0 AND p.q > 0 THEN
               (sign(m.q - p.q) * sign(p.r))::INT
               * ((abs(m.q - p.q) * (abs(p.r) * 10000)::HUGEINT + 50 * p.q) // (100 * p.q))
                   ::DECIMAL(21, 0) * 0.01
           END AS volume
    FROM monthly m
    FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly) p
         USING (cat_id, item_id, month_start)
)
SELECT cat_id, month_start, sum(r1)::DECIMAL(31, 4) AS revenue_usd,
       sum(r0)::DECIMAL(31, 4) AS prior_revenue_usd,
       coalesce(sum(volume), 0)::DECIMAL(31, 4) AS volume_effect_usd,
       coalesce(sum(r1 - r0 - volume), 0)::DECIMAL(31, 4) AS price_effect_usd,
       sum(if(volume IS NULL, r1 - r0, 0))::DECIMAL(31, 4) AS assortment_effect_usd
FROM paired
GROUP BY cat_id, month_start
HAVING bool_or(is_present)
