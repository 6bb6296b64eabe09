-- uses: star_rows
SELECT year,
       (sum(revenue_amount_usd) FILTER (month = 1))::DECIMAL(31, 4) AS jan,
       (sum(revenue_amount_usd) FILTER (month = 2))::DECIMAL(31, 4) AS feb,
       (sum(revenue_amount_usd) FILTER (month = 3))::DECIMAL(31, 4) AS mar,
       (sum(revenue_amount_usd) FILTER (month = 4))::DECIMAL(31, 4) AS apr,
       (sum(revenue_amount_usd) FILTER (month = 5))::DECIMAL(31, 4) AS may,
       (sum(revenue_amount_usd) FILTER (month = 6))::DECIMAL(31, 4) AS jun,
       (sum(revenue_amount_usd) FILTER (month = 7))::DECIMAL(31, 4) AS jul,
       (sum(revenue_amount_usd) FILTER (month = 8))::DECIMAL(31, 4) AS aug,
       (sum(revenue_amount_usd) FILTER (month = 9))::DECIMAL(31, 4) AS sep,
       (sum(revenue_amount_usd) FILTER (month = 10))::DECIMAL(31, 4) AS oct,
       (sum(revenue_amount_usd) FILTER (month = 11))::DECIMAL(31, 4) AS nov,
       (sum(revenue_amount_usd) FILTER (month = 12))::DECIMAL(31, 4) AS "dec",
       sum(revenue_amount_usd)::DECIMAL(31, 4) AS total
FROM star_rows
GROUP BY ROLLUP (year)
