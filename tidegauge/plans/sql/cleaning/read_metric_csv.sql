WITH named AS (
    SELECT *, cells[list_position(header, 'Time')] AS time, cells[list_position(header, 'Value')] AS number,
           map_from_entries([pair FOR pair IN list_zip(header, cells) IF pair[1] NOT IN ('Time', 'Value')]) AS label_map
    FROM ${csv_records} WHERE row_no > 0 AND len(cells) = len(header)
)
SELECT file_id, row_no, regexp_replace(file_name, '\.csv$', '') AS metric, try_cast(time AS TIMESTAMP) AS ts,
       CASE WHEN regexp_full_match(number, '[0-9eE.+-]+') AND isfinite(try_cast(number AS DOUBLE))
            THEN try_cast(number AS DOUBLE) END AS value,
       ${label_text} AS labels
FROM named
WHERE number IS NOT NULL AND ts IS NOT NULL
    AND regexp_full_match(time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
