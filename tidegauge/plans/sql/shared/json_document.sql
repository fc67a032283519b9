-- An expression: the column body as JSON, if the status is 200 and it is one valid object.
CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN try_cast(body AS JSON) END
