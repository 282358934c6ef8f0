-- Every non-empty line of every delivery, split into fields, beside its file's header.
SELECT *,
    line_no > min(line_no) OVER file AS is_data,
    arg_min(fields, line_no) OVER file AS header,
    list_filter(['A' || n FOR n IN range(1, 17)], lambda name: name NOT IN header) AS lacking
FROM (
    SELECT *,
        [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*")*[^,]*)', 1)] AS fields
    FROM (
        SELECT delivery_id, source_file, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1)::INT AS line_no
        FROM delivery_copies)
    WHERE line <> '')
WINDOW file AS (PARTITION BY delivery_id)
