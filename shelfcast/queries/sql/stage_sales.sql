SELECT id, item_id, dept_id, cat_id, store_id, state_id, s.d,
       c.date::DATE AS sale_date, sales AS units_sold
FROM sales_train s LEFT JOIN calendar c ON c.d = s.d
QUALIFY row_number() OVER (
    PARTITION BY item_id, store_id, s.d
    ORDER BY s.loaded_at DESC, sales DESC, id DESC, dept_id DESC, cat_id DESC, state_id DESC) = 1
