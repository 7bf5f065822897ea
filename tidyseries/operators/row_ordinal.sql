-- Record number of every line (NULL for blank lines), per file in line order.
SELECT l.file_id, l.line_no, r.record_idx
FROM crosstab_lines l
LEFT JOIN (SELECT file_id, line_no, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INTEGER AS record_idx
           FROM crosstab_lines WHERE NOT regexp_full_match(line, ' *')) r
  ON l.file_id = r.file_id AND l.line_no = r.line_no
