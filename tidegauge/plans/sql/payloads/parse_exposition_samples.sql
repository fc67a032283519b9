WITH matched AS (
    SELECT *, unnest(regexp_extract(
        trim(line, ' ' || chr(9) || chr(13)),
        '^([a-zA-Z_:][\w:]*)(?:\{((?:[a-zA-Z_]\w*="(?:[^"\\]|\\[\\"n])*",)*(?:[a-zA-Z_]\w*="(?:[^"\\]|\\[\\"n])*")?)\})?'
        || '[ \t]+([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)(?:[ \t]+([+-]?\d+))?$',
        ['metric', 'pairs', 'number', 'millis']))
    FROM ${page_lines}
), labelled AS (
    -- The three escapes mean the same in JSON.
    SELECT *, map(regexp_extract_all(pairs, '(\w+)="(?:[^"\\]|\\.)*"', 1),
                  [json_extract_string(text, '$')
                      FOR text IN regexp_extract_all(pairs, '\w+=("(?:[^"\\]|\\.)*")', 1)]) AS label_map
    FROM matched WHERE metric <> ''
)
SELECT scrape_id, line_no, metric, ${label_text} AS labels,
       coalesce(epoch_ms(try_cast(millis AS BIGINT)), scraped_at) AS ts,
       CASE WHEN isfinite(try_cast(number AS DOUBLE)) THEN try_cast(number AS DOUBLE) END AS value
FROM labelled
