-- Per file: records, blank lines, width, smallest and largest record, data records, header_ok.
WITH r AS (SELECT file_id, line_no, NOT regexp_full_match(line, ' *') AS is_rec,
                  len(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1)) AS n
           FROM crosstab_lines),
w AS (SELECT file_id, n AS width FROM (
        SELECT file_id, n, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM r WHERE is_rec)
      WHERE rn = 1)
SELECT r.file_id, count(*) FILTER (WHERE is_rec)::BIGINT AS records,
       count(*) FILTER (WHERE NOT is_rec)::BIGINT AS blank_lines,
       any_value(w.width)::INTEGER AS width,
       min(n) FILTER (WHERE is_rec)::INTEGER AS min_cells, max(n) FILTER (WHERE is_rec)::INTEGER AS max_cells,
       greatest(count(*) FILTER (WHERE is_rec) - 4, 0)::BIGINT AS data_records,
       count(*) FILTER (WHERE is_rec) >= 4 AS header_ok
FROM r LEFT JOIN w ON r.file_id = w.file_id GROUP BY r.file_id
