-- uses: dense_item_demand
WITH baselines AS (
    SELECT o.item_id, o.sale_date AS origin, avg(h.actual_units) AS baseline
    FROM dense_item_demand o
    JOIN dense_item_demand h
      ON h.item_id = o.item_id AND h.sale_date BETWEEN o.sale_date - 28 AND o.sale_date - 1
    WHERE (o.sale_date - (SELECT min(sale_date) FROM dense_item_demand)) % 28 = 0
      AND o.sale_date + 28 <= (SELECT max(sale_date) FROM dense_item_demand)
    GROUP BY o.item_id, o.sale_date
    HAVING count(*) = 28
)
SELECT b.item_id, origin AS forecast_origin_date, (sale_date - origin)::INT AS horizon_day,
       sale_date AS forecast_date, actual_units, baseline AS baseline_forecast_units,
       abs(actual_units - baseline) AS absolute_error,
       pow(actual_units - baseline, 2) AS squared_error, actual_units - baseline AS signed_error,
       absolute_error / nullif(actual_units, 0) AS absolute_percentage_error,
       signed_error / nullif(actual_units, 0) AS signed_percentage_error
FROM baselines b
JOIN dense_item_demand a ON a.item_id = b.item_id AND a.sale_date BETWEEN origin + 1 AND origin + 28
