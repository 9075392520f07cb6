SELECT entity, count(*) FILTER (status = 'loaded') AS files_loaded,
    count(*) FILTER (status <> 'loaded') AS files_refused, sum(rows_loaded)::BIGINT AS lake_rows
FROM ${plans/file_verdicts} SEMI JOIN order_csv_lines USING (file_name)
GROUP BY entity
