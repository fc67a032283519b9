WITH lines AS (
    SELECT file_id, file_name, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM metric_files WHERE csv_text <> '')
), split AS (
    SELECT file_id, file_name, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS row_no,
           [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM lines WHERE line <> '' OR line_no = 1
)
SELECT split.*, [trim(name) FOR name IN heads.cells] AS header
FROM split JOIN split heads ON heads.file_id = split.file_id AND heads.row_no = 0
