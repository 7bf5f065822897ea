-- Training labels of area and month number ranked by frequency; one extra index for unseen labels.
WITH s AS (SELECT trim(area, ' ') AS area, year::INTEGER AS year, trim(month, ' ') AS month, (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END)::INTEGER AS month_num, sum(deaths)::DOUBLE AS total FROM death_facts WHERE (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END) IS NOT NULL GROUP BY 1, 2, 3, 4),
t AS (SELECT *, CASE WHEN year = (SELECT max(year) FROM s) THEN 'test' ELSE 'train' END AS split FROM s),
l AS (SELECT 'area' AS column_name, area AS label FROM t WHERE split = 'train'
      UNION ALL SELECT 'month_num', month_num::VARCHAR FROM t WHERE split = 'train'),
f AS (SELECT column_name, label, count(*)::BIGINT AS frequency FROM l GROUP BY 1, 2)
SELECT column_name, label, frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, label) - 1)::DOUBLE AS index
FROM f
UNION ALL
SELECT column_name, NULL, 0::BIGINT, count(*)::DOUBLE FROM f GROUP BY 1
