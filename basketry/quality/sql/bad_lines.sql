SELECT file_name, line_no, fault AS reason,
    if(fault = 'bad_number', bad_column, NULL) AS column_name, line_text
FROM ${plans/csv_records}
WHERE entity IS NOT NULL AND fault IS NOT NULL
