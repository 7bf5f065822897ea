-- Distinct area and month labels with their space-trimmed form and row counts.
SELECT column_name, label, trim(label, ' ') AS trimmed, count(*)::BIGINT AS rows
FROM (SELECT 'area' AS column_name, area AS label FROM death_facts
      UNION ALL SELECT 'month', month FROM death_facts)
GROUP BY column_name, label
