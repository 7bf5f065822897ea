-- Top areas, yearly trend, seasonality and totals by sex, as one table.
WITH k AS (SELECT area, year, sex, deaths, (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END) AS month_num FROM death_facts WHERE (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END) IS NOT NULL)
SELECT report, label, position::INTEGER AS position, total::DOUBLE AS total FROM (
  SELECT 'top_areas' AS report, area AS label, row_number() OVER (ORDER BY total DESC, area) AS position, total
  FROM (SELECT area, sum(deaths) AS total FROM k GROUP BY 1) QUALIFY position <= 15
  UNION ALL
  SELECT 'yearly', year::VARCHAR, row_number() OVER (ORDER BY year), total
  FROM (SELECT year, sum(deaths) AS total FROM k GROUP BY 1)
  UNION ALL
  SELECT 'seasonality', month_num::VARCHAR, row_number() OVER (ORDER BY month_num), total
  FROM (SELECT month_num, sum(deaths) AS total FROM k GROUP BY 1)
  UNION ALL
  SELECT 'by_sex', sex, row_number() OVER (ORDER BY total DESC, sex), total
  FROM (SELECT sex, sum(deaths) AS total FROM k GROUP BY 1))
