-- The cells of every non-empty line of every upload. Line 1 is the header.
SELECT file_id, feed, line_number,
    [nullif(if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM (
    SELECT file_id, feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (
        SELECT file_id, feed,
            [line FOR line IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')
                IF line <> ''] AS lines
        FROM feed_files
    )
)
