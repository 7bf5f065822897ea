-- Test rows scored with the seasonal training mean, and their absolute error.
WITH s AS (SELECT trim(area, ' ') AS area, year::INTEGER AS year, trim(month, ' ') AS month, (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END)::INTEGER AS month_num, sum(deaths)::DOUBLE AS total FROM death_facts WHERE (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END) IS NOT NULL GROUP BY 1, 2, 3, 4),
t AS (SELECT *, CASE WHEN year = (SELECT max(year) FROM s) THEN 'test' ELSE 'train' END AS split FROM s),
pm AS (SELECT area, month_num, avg(total) AS m FROM t WHERE split = 'train' GROUP BY 1, 2),
scored AS (SELECT t.area, t.year, t.month, t.month_num, t.total,
                  coalesce(pm.m, (SELECT avg(total) FROM t WHERE split = 'train')) AS prediction
           FROM t LEFT JOIN pm ON t.area = pm.area AND t.month_num = pm.month_num WHERE t.split = 'test')
SELECT area, year, month, month_num, total, prediction, abs(total - prediction) AS abs_error FROM scored
