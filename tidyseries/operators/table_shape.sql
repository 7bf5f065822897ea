-- Rows and columns of each delivered table.
SELECT 'export_files' AS table_name, (SELECT count(*) FROM export_files)::BIGINT AS rows, 6 AS columns
UNION ALL SELECT 'crosstab_lines', (SELECT count(*) FROM crosstab_lines)::BIGINT, 3
UNION ALL SELECT 'series_lines', (SELECT count(*) FROM series_lines)::BIGINT, 3
UNION ALL SELECT 'death_facts', (SELECT count(*) FROM death_facts)::BIGINT, 6
