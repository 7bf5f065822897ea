-- Per crosstab export: declared charset, lines, and lines holding U+FFFD.
SELECT f.file_id, f.charset, coalesce(l.lines, 0)::BIGINT AS lines, coalesce(l.damaged, 0)::BIGINT AS damaged_lines
FROM export_files f
LEFT JOIN (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE contains(line, '�')) AS damaged
           FROM crosstab_lines GROUP BY 1) l ON f.file_id = l.file_id
WHERE f.kind = 'crosstab'
