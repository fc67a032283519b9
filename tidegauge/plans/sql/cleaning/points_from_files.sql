WITH samples AS (
    SELECT *, row_number() OVER (ORDER BY file_id, row_no) AS point_id
    FROM ${read_metric_csv} JOIN (SELECT file_id, datasource_uid FROM metric_files) USING (file_id)
)
SELECT * FROM ${stacked_points}
