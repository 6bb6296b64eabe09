-- uses: dim_item, dim_store
SELECT dimension, parent_id, child_id, count(*) AS member_count, count(DISTINCT key) AS key_count,
       count(*) FILTER (versions > 1) AS conflicting_members,
       if(member_count = key_count AND conflicting_members = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'item' AS dimension, cat_id AS parent_id, dept_id AS child_id, item_key AS key,
           (SELECT count(DISTINCT (s.dept_id, s.cat_id)) FROM sales_train s WHERE s.item_id = i.item_id)
               AS versions
    FROM dim_item i
    UNION ALL
    SELECT 'store', state_id, NULL, store_key,
           (SELECT count(DISTINCT s.state_id) FROM sales_train s WHERE s.store_id = t.store_id)
    FROM dim_store t
)
GROUP BY dimension, parent_id, child_id
