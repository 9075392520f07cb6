WITH cells AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS position,
        unnest(header) AS column_name, unnest(if(is_header, NULL, fields)) AS cell
    FROM ${plans/csv_records}
    WHERE ends_with(file_name, '.csv') AND header_text <> '' AND len(fields) = len(header)
),
typed AS (
    SELECT *, CASE
        WHEN coalesce(cell, '') = '' THEN 1
        WHEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN 3
        ELSE 4
    END AS breadth
    FROM cells
)
SELECT file_name, position, column_name,
    ['empty', 'bigint', 'double', 'string'][max(breadth)] AS inferred_type,
    count(*) FILTER (cell <> '') AS filled, count(*) FILTER (cell = '') AS empty
FROM typed
GROUP BY file_name, position, column_name
