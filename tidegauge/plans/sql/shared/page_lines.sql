SELECT scrape_id, scraped_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT DISTINCT scrape_id, scraped_at, string_split(body, chr(10)) AS lines FROM scrape_texts
      WHERE http_status = 200)
