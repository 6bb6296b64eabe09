-- uses: validated_csv_lines
SELECT source_table, file_name, line_no, len(fields)::INT AS field_count, reason
FROM validated_csv_lines
WHERE reason IS NOT NULL
