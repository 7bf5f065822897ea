-- Monthly totals per area numbered by area, year, month number (NULL first) and month.
SELECT row_number() OVER (ORDER BY area, year, month_num NULLS FIRST, month)::BIGINT AS position,
       area, year, month, month_num, total
FROM (SELECT area, year::INTEGER AS year, trim(month, ' ') AS month, (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END)::INTEGER AS month_num,
             sum(deaths)::BIGINT AS total FROM death_facts GROUP BY 1, 2, 3, 4)
