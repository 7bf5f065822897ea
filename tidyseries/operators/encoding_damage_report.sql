-- Labels holding U+FFFD per column, with rows and deaths.
SELECT column_name, label, count(*)::BIGINT AS rows, sum(deaths)::BIGINT AS deaths FROM (
  SELECT 'sex' AS column_name, sex AS label, deaths FROM death_facts
  UNION ALL SELECT 'age_group', age_group, deaths FROM death_facts
  UNION ALL SELECT 'area', area, deaths FROM death_facts
  UNION ALL SELECT 'month', month, deaths FROM death_facts)
WHERE contains(label, '�') GROUP BY 1, 2
