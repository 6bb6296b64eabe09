SELECT md5(store_id) AS store_key, store_id, state_id
FROM sales_train
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY loaded_at DESC, state_id DESC) = 1
