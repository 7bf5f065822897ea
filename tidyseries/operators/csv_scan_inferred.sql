-- Header names of the series files with types inferred from all values.
WITH d AS (SELECT file_id, line_no, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1), lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND suffix(c, '"') THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS c
      FROM series_lines WHERE line_no <> 0 AND NOT regexp_full_match(line, ' *')),
f AS (SELECT file_id, line_no, nullif(c[1], '') AS area, nullif(c[2], '') AS year, nullif(c[3], '') AS month,
             nullif(c[4], '') AS month_num, nullif(c[5], '') AS total FROM d)
SELECT 0 AS position, 'area' AS name, (CASE WHEN count(area) = 0 THEN 'string' WHEN bool_and(area IS NULL OR (regexp_full_match(area, '[+-]?[0-9]+') AND try_cast(area AS BIGINT) BETWEEN -2147483648 AND 2147483647)) THEN 'int' WHEN bool_and(area IS NULL OR (regexp_full_match(area, '[+-]?[0-9]+') AND try_cast(area AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(area IS NULL OR regexp_full_match(area, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END) AS type FROM f
UNION ALL SELECT 1 AS position, 'year' AS name, (CASE WHEN count(year) = 0 THEN 'string' WHEN bool_and(year IS NULL OR (regexp_full_match(year, '[+-]?[0-9]+') AND try_cast(year AS BIGINT) BETWEEN -2147483648 AND 2147483647)) THEN 'int' WHEN bool_and(year IS NULL OR (regexp_full_match(year, '[+-]?[0-9]+') AND try_cast(year AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(year IS NULL OR regexp_full_match(year, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END) AS type FROM f
UNION ALL SELECT 2 AS position, 'month' AS name, (CASE WHEN count(month) = 0 THEN 'string' WHEN bool_and(month IS NULL OR (regexp_full_match(month, '[+-]?[0-9]+') AND try_cast(month AS BIGINT) BETWEEN -2147483648 AND 2147483647)) THEN 'int' WHEN bool_and(month IS NULL OR (regexp_full_match(month, '[+-]?[0-9]+') AND try_cast(month AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(month IS NULL OR regexp_full_match(month, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END) AS type FROM f
UNION ALL SELECT 3 AS position, 'month_num' AS name, (CASE WHEN count(month_num) = 0 THEN 'string' WHEN bool_and(month_num IS NULL OR (regexp_full_match(month_num, '[+-]?[0-9]+') AND try_cast(month_num AS BIGINT) BETWEEN -2147483648 AND 2147483647)) THEN 'int' WHEN bool_and(month_num IS NULL OR (regexp_full_match(month_num, '[+-]?[0-9]+') AND try_cast(month_num AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(month_num IS NULL OR regexp_full_match(month_num, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END) AS type FROM f
UNION ALL SELECT 4 AS position, 'total' AS name, (CASE WHEN count(total) = 0 THEN 'string' WHEN bool_and(total IS NULL OR (regexp_full_match(total, '[+-]?[0-9]+') AND try_cast(total AS BIGINT) BETWEEN -2147483648 AND 2147483647)) THEN 'int' WHEN bool_and(total IS NULL OR (regexp_full_match(total, '[+-]?[0-9]+') AND try_cast(total AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(total IS NULL OR regexp_full_match(total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END) AS type FROM f
