-- Every record of every crosstab file as its CSV cells, numbered in line order.
WITH rec AS (SELECT file_id, line_no, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1), lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND suffix(c, '"') THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS c,
                (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INTEGER AS record_idx
         FROM crosstab_lines WHERE NOT regexp_full_match(line, ' *'))
SELECT file_id, record_idx, c AS cells FROM rec
