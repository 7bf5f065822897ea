-- Year label of every kept value column of complete files, parsed to an integer where it is one.
WITH rec AS (SELECT file_id, line_no, list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1), lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND suffix(c, '"') THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS c,
                (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INTEGER AS record_idx
         FROM crosstab_lines WHERE NOT regexp_full_match(line, ' *')),
hdr AS (SELECT file_id, count(*) AS nh,
                any_value(c) FILTER (WHERE record_idx = 0) AS c0,
                any_value(c) FILTER (WHERE record_idx = 2) AS c2,
                any_value(c) FILTER (WHERE record_idx = 3) AS c3
         FROM rec WHERE record_idx < 4 GROUP BY file_id),
dim AS (SELECT file_id, pos,
               trim(coalesce(c0[pos + 1], ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS area,
               trim(coalesce(c2[pos + 1], ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS year_label,
               trim(coalesce(c3[pos + 1], ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS month
        FROM (SELECT file_id, c0, c2, c3, unnest(range(2, len(c0))) AS pos FROM hdr WHERE nh = 4))
SELECT file_id, pos::INTEGER AS pos, year_label,
       CASE WHEN regexp_full_match(year_label, '[+-]?[0-9]+') THEN try_cast(year_label AS INTEGER) END AS year
FROM dim WHERE area <> '' AND year_label <> '' AND month <> ''
