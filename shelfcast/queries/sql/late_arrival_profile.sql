SELECT delivery, lag_days, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
       (sum(count(*)) OVER (PARTITION BY delivery ORDER BY lag_days))::DOUBLE
           / sum(count(*)) OVER (PARTITION BY delivery) AS cumulative_share
FROM (
    SELECT store_id, (s.loaded_at::DATE - c.date::DATE)::INT AS lag_days,
           if(s.loaded_at = min(s.loaded_at) OVER (PARTITION BY item_id, store_id, d), 'first', 'later')
               AS delivery
    FROM sales_train s JOIN calendar c USING (d)
)
GROUP BY delivery, lag_days
