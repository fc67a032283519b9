WITH cells AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_pos, unnest(header) AS column_name,
           unnest(CASE WHEN row_no > 0 THEN cells END) AS cell
    FROM ${csv_records} WHERE len(cells) = len(header)
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf)')
               THEN try_cast(cell AS DOUBLE) END AS number
    FROM cells
)
SELECT file_id, column_pos, column_name, count(cell) AS cells, count(*) FILTER (cell IN ('', 'NaN')) AS missing,
       count(number) AS numbers,
       CASE WHEN missing = count(cell) THEN 'empty' WHEN missing + numbers = count(cell) THEN 'double'
            ELSE 'string' END AS inferred_type,
       min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number
FROM typed GROUP BY file_id, column_pos, column_name
