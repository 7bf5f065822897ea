-- For each sex, the 15 areas with the largest all-time totals.
SELECT sex, area, total, position::INTEGER AS position FROM (
  SELECT sex, area, total, row_number() OVER (PARTITION BY sex ORDER BY total DESC, area ASC) AS position
  FROM (SELECT sex, area, sum(deaths)::BIGINT AS total FROM death_facts WHERE (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END) IS NOT NULL GROUP BY 1, 2))
WHERE position <= 15
