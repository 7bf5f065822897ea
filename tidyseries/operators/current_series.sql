-- Per area and month, the series row of the latest publication, and how many files hold the key.
WITH typed AS (SELECT * FROM (
WITH d AS (
  SELECT file_id, line_no,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
           lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND suffix(c, '"')
                     THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS c
  FROM series_lines WHERE line_no <> 0 AND NOT regexp_full_match(line, ' *')),
f AS (SELECT file_id, line_no, nullif(c[1], '') AS area, nullif(c[2], '') AS year, nullif(c[3], '') AS month,
             nullif(c[4], '') AS month_num, nullif(c[5], '') AS total FROM d)
SELECT file_id, line_no, area,
       CASE WHEN regexp_full_match(year, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(trunc(year::DOUBLE) AS INTEGER) END AS year,
       month,
       CASE WHEN regexp_full_match(month_num, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(trunc(month_num::DOUBLE) AS INTEGER) END AS month_num,
       CASE WHEN regexp_full_match(total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN total::DOUBLE END AS total
FROM f
) WHERE area IS NOT NULL AND year IS NOT NULL AND month_num IS NOT NULL AND total IS NOT NULL),
trimmed AS (SELECT file_id, line_no, trim(area, ' ') AS area, year, trim(month, ' ') AS month, month_num, total FROM typed),
ranked AS (SELECT t.*, row_number() OVER (PARTITION BY area, year, month_num
                     ORDER BY published_at DESC NULLS LAST, t.file_id DESC, line_no DESC) AS place
           FROM trimmed t LEFT JOIN export_files e ON t.file_id = e.file_id),
held AS (SELECT area, year, month_num, count(DISTINCT file_id) AS files FROM trimmed GROUP BY ALL)
SELECT r.area, r.year, r.month, r.month_num, r.total, r.file_id, h.files
FROM ranked r JOIN held h ON r.area = h.area AND r.year = h.year AND r.month_num = h.month_num
WHERE place = 1
