-- Per announced or delivered file: lines announced, received and missing, and a status.
WITH lines AS (SELECT file_id, line_no FROM crosstab_lines UNION ALL SELECT file_id, line_no FROM series_lines),
files AS (SELECT file_id FROM export_files UNION SELECT file_id FROM file_manifests UNION SELECT file_id FROM lines),
counted AS (SELECT f.file_id, m.line_count, count(l.line_no) AS received,
                   m.line_count - count(DISTINCT CASE WHEN l.line_no BETWEEN 0 AND m.line_count - 1 THEN l.line_no END) AS missing
            FROM files f LEFT JOIN file_manifests m ON f.file_id = m.file_id LEFT JOIN lines l ON f.file_id = l.file_id
            GROUP BY f.file_id, m.line_count)
SELECT file_id, line_count, received, missing::BIGINT AS missing,
       CASE WHEN received = 0 THEN 'absent' WHEN line_count IS NULL THEN 'unannounced'
            WHEN missing > 0 THEN 'partial' ELSE 'complete' END AS status
FROM counted
