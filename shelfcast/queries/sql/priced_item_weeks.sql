-- uses: star_rows
SELECT item_id, week_start, cat_id,
       -- Ten-thousandths, rounded half away from zero in whole numbers.
       (sign(sum(sell_price))::INT
        * (((abs(sum(sell_price)) * 20000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT
        * 0.0001)::DECIMAL(10, 4) AS avg_price,
       sum(units_sold)::DOUBLE / count(*) AS avg_units_sold
FROM star_rows
WHERE sell_price IS NOT NULL
GROUP BY item_id, week_start, cat_id
