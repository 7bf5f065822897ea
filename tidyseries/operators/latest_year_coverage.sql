-- Per area, the months of the latest year present, and their deaths.
WITH k AS (SELECT area, year, deaths, (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END) AS month_num FROM death_facts WHERE (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END) IS NOT NULL)
SELECT area, max(year)::INTEGER AS year, count(DISTINCT month_num)::INTEGER AS months,
       min(month_num)::INTEGER AS first_month, max(month_num)::INTEGER AS last_month,
       sum(deaths)::BIGINT AS deaths
FROM k WHERE year = (SELECT max(year) FROM k) GROUP BY 1
