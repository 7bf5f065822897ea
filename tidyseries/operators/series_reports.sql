-- Top areas, yearly trend and seasonality of the complete series rows.
WITH d AS (SELECT file_id, line_no, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1), lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND suffix(c, '"') THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS c
      FROM series_lines WHERE line_no <> 0 AND NOT regexp_full_match(line, ' *')),
f AS (SELECT file_id, line_no, nullif(c[1], '') AS area, nullif(c[2], '') AS year, nullif(c[3], '') AS month,
             nullif(c[4], '') AS month_num, nullif(c[5], '') AS total FROM d),
typed AS (SELECT file_id, line_no, area,
       CASE WHEN regexp_full_match(year, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(trunc(year::DOUBLE) AS INTEGER) END AS year,
       month,
       CASE WHEN regexp_full_match(month_num, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(trunc(month_num::DOUBLE) AS INTEGER) END AS month_num,
       CASE WHEN regexp_full_match(total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN total::DOUBLE END AS total
FROM f),
complete AS (SELECT * FROM typed WHERE area IS NOT NULL AND year IS NOT NULL AND month_num IS NOT NULL AND total IS NOT NULL)
SELECT report, label, position::INTEGER AS position, total::DOUBLE AS total FROM (
  SELECT 'top_areas' AS report, area AS label, row_number() OVER (ORDER BY total DESC, area) AS position, total
  FROM (SELECT area, sum(total) AS total FROM complete GROUP BY 1) QUALIFY position <= 15
  UNION ALL
  SELECT 'yearly', year::VARCHAR, row_number() OVER (ORDER BY year), total
  FROM (SELECT year, sum(total) AS total FROM complete GROUP BY 1)
  UNION ALL
  SELECT 'seasonality', month_num::VARCHAR, row_number() OVER (ORDER BY month_num), total
  FROM (SELECT month_num, sum(total) AS total FROM complete GROUP BY 1))
