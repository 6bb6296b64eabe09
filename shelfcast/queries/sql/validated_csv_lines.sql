-- Every line below a header, with its fields and its first reason for rejection, if any.
WITH layouts (source_table, field_total, kinds, lengths) AS (VALUES
    ('calendar_csv', 14,
     ['date', 'int', 'text', 'int', 'int', 'int', 'text', 'event', 'event', 'event', 'event'],
     [NULL, NULL, 10, NULL, NULL, NULL, 10, 50, 20, 50, 20]),
    ('prices_csv', 4, ['text', 'text', 'int', 'price'], [10, 20]),
    ('sales_csv', 766, ['text', 'text', 'text', 'text', 'text', 'text'], [50, 20, 20, 20, 10, 5])
), lines AS (
    SELECT source_table, file_name, line_no, string_split(line, ',') AS fields
    FROM (
        SELECT 'calendar_csv' AS source_table, * FROM calendar_csv
        UNION ALL SELECT 'prices_csv', * FROM prices_csv
        UNION ALL SELECT 'sales_csv', * FROM sales_csv
    )
    WHERE line_no <> 1
), cells AS (
    SELECT source_table, file_name, line_no, field_total, text,
           coalesce(kinds[place], 'int') AS kind, lengths[place] AS max_length
    FROM (
        SELECT * EXCLUDE (fields), unnest(fields) AS text, generate_subscripts(fields, 1) AS place
        FROM lines
    ) JOIN layouts USING (source_table)
), verdicts AS (
    SELECT source_table, file_name, line_no,
           CASE WHEN count(*) <> field_total THEN 'field_count'
                WHEN bool_or(text = '' AND kind <> 'event') THEN 'missing_value'
                WHEN bool_or(length(text) > max_length) THEN 'too_long'
                WHEN NOT bool_and(CASE kind
                    WHEN 'int' THEN regexp_full_match(text, '[+-]?[0-9]+')
                                    AND try_cast(text AS INT) IS NOT NULL
                    WHEN 'price' THEN regexp_full_match(text, '[+-]?[0-9]{1,6}([.][0-9]{1,4})?')
                    WHEN 'date' THEN length(text) = 10
                                     AND try_cast(text AS DATE)::VARCHAR IS NOT DISTINCT FROM text
                END) THEN 'bad_value'
           END AS reason
    FROM cells
    GROUP BY source_table, file_name, line_no, field_total
)
SELECT * FROM lines JOIN verdicts USING (source_table, file_name, line_no)
