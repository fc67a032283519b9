SELECT scrape_id, split_part(line, ' ', 1) AS entry_key, arg_max(line[strpos(line, ' ') + 1:], line_no) AS entry_value
FROM ${page_lines} WHERE line LIKE '% %' AND line NOT LIKE '#%' GROUP BY ALL
