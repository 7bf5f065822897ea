-- Every non-blank series line, header included, with all its fields as text.
SELECT file_id, line_no,
       list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"[^,]*|[^,]*)', 1),
                      lambda c: nullif(CASE WHEN regexp_full_match(c, '"[^"]*(?:""[^"]*)*"') THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END, '')) AS fields
FROM series_lines WHERE NOT regexp_full_match(line, ' *')
