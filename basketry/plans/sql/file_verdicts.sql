SELECT file_name, entity,
    CASE
        WHEN entity IS NULL THEN 'bad_name'
        WHEN NOT header_is_sound THEN 'bad_header'
        WHEN count(fault) > 0 THEN 'bad_record'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', count(*) - 1, 0) AS rows_loaded
FROM ${plans/csv_records}
GROUP BY file_name, entity, header_is_sound
