-- The records of sound files, as maps from column name to text.
SELECT archive, entity, map(header, fields) AS field
FROM (
    SELECT * FROM ${plans/csv_records}
    WHERE entity IS NOT NULL
    QUALIFY count(fault) OVER (PARTITION BY file_name) = 0 AND NOT is_header
)
