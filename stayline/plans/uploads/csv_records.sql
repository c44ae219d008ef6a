-- Every non-empty line of every upload as a list of fields; the header is record 0.
WITH files AS (
    SELECT object_key,
        [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line <> '']
            AS lines
    FROM raw_files
), records AS (
    SELECT object_key, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM files
)
SELECT object_key, record_no,
    [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
     FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM records
