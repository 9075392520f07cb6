-- Every archived line, split into fields and checked against its file's header.
WITH layouts(entity, expected) AS (VALUES
    ('orders', ['order_id', 'user_id', 'eval_set', 'order_number', 'order_dow',
        'order_hour_of_day', 'days_since_prior_order']),
    ('order_products__prior', ['order_id', 'product_id', 'add_to_cart_order', 'reordered']),
    ('order_products__train', ['order_id', 'product_id', 'add_to_cart_order', 'reordered']),
    ('products', ['product_id', 'product_name', 'aisle_id', 'department_id']),
    ('aisles', ['aisle_id', 'aisle']),
    ('departments', ['department_id', 'department'])
),
split AS (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM (
        SELECT *, 'order' AS archive FROM order_csv_lines
        UNION ALL SELECT *, 'catalog' FROM catalog_csv_lines
    )
),
bound AS (
    SELECT line.*, entity, head.line_text AS header_text, head.fields AS header,
        coalesce(list_sort(head.fields) = list_sort(expected), false) AS header_is_sound
    FROM split line
    JOIN split head ON head.file_name = line.file_name AND head.is_header
    LEFT JOIN layouts ON string_split(line.file_name, '/')[-1] = entity || '.csv'
),
checked AS (
    SELECT *, [
        header[i] FOR i IN range(1, len(header) + 1)
        IF header[i] NOT IN ('eval_set', 'product_name', 'aisle', 'department')
            AND fields[i] <> ''
            AND NOT (
                regexp_full_match(fields[i], '-?[0-9]+(\.[0-9]+)?')
                AND (header[i] = 'days_since_prior_order' OR fields[i] NOT LIKE '%.%')
                AND try_cast(split_part(fields[i], '.', 1) AS BIGINT) IS NOT NULL
            )
    ][1] AS bad_column
    FROM bound
)
SELECT *, CASE
    WHEN NOT header_is_sound THEN if(is_header, 'bad_header', NULL)
    WHEN is_header THEN NULL
    WHEN fields IS NULL THEN 'bad_quoting'
    WHEN len(fields) <> len(header) THEN 'field_count'
    WHEN bad_column IS NOT NULL THEN 'bad_number'
END AS fault
FROM checked
WHERE is_header OR line_text <> ''
