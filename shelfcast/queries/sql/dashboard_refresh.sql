-- uses: forecast_vs_actual, dim_calendar, dim_item, dim_store
WITH children AS (
    SELECT unnest(['fact_date', 'fact_item', 'fact_store']) AS link,
           unnest([date_key, item_key, store_key]) AS key
    FROM fact_daily_sales
    UNION ALL
    SELECT unnest(['mart_date', 'mart_item']), unnest([observation_date::VARCHAR, item_id])
    FROM forecast_vs_actual
), parents AS (
    SELECT unnest(['fact_date', 'mart_date']) AS link, unnest([date_key, calendar_date::VARCHAR]) AS key
    FROM dim_calendar
    UNION ALL SELECT unnest(['fact_item', 'mart_item']), unnest([item_key, item_id]) FROM dim_item
    UNION ALL SELECT 'fact_store', store_key FROM dim_store
), unmatched AS (FROM children ANTI JOIN parents USING (link, key)),
used AS (FROM parents SEMI JOIN children USING (link, key))
SELECT relationship,
       (SELECT count(*) FROM children WHERE link = relationship) AS child_rows,
       (SELECT count(*) FROM parents WHERE link = relationship) AS parent_rows,
       (SELECT count(*) FROM unmatched WHERE link = relationship) AS unmatched_rows,
       (SELECT count(*) FROM used WHERE link = relationship) AS used_parent_rows
FROM unnest(['fact_date', 'fact_item', 'fact_store', 'mart_date', 'mart_item']) links(relationship)
