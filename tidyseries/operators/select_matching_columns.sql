-- Data lines of the series files with the fields whose names mention year or month.
WITH d AS (SELECT file_id, line_no, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1), lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND suffix(c, '"') THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS c
      FROM series_lines WHERE line_no <> 0 AND NOT regexp_full_match(line, ' *')),
f AS (SELECT file_id, line_no, nullif(c[1], '') AS area, nullif(c[2], '') AS year, nullif(c[3], '') AS month,
             nullif(c[4], '') AS month_num, nullif(c[5], '') AS total FROM d)
SELECT file_id, line_no, year, month, month_num FROM f
