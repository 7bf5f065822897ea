-- Monthly rows with a known month tagged by whether they belong to the latest year.
WITH m AS (SELECT area, year::INTEGER AS year, trim(month, ' ') AS month, (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END)::INTEGER AS month_num,
                  sum(deaths)::BIGINT AS total FROM death_facts WHERE (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END) IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT area, year, month, month_num, total,
       CASE WHEN year = (SELECT max(year) FROM m) THEN 'latest' ELSE 'before' END AS period
FROM m
