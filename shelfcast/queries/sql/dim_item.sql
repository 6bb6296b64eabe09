SELECT md5(item_id) AS item_key, item_id, dept_id, cat_id
FROM sales_train
QUALIFY row_number() OVER (
    PARTITION BY item_id ORDER BY loaded_at DESC, dept_id DESC, cat_id DESC) = 1
