-- Sparse feature vectors: area block, month block, then the year.
WITH s AS (SELECT trim(area, ' ') AS area, year::INTEGER AS year, trim(month, ' ') AS month, (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END)::INTEGER AS month_num,
              sum(deaths)::DOUBLE AS total FROM death_facts WHERE (CASE trim(month, ' ') WHEN 'Enero' THEN 1 WHEN 'Febrero' THEN 2 WHEN 'Marzo' THEN 3 WHEN 'Abril' THEN 4 WHEN 'Mayo' THEN 5 WHEN 'Junio' THEN 6 WHEN 'Julio' THEN 7 WHEN 'Agosto' THEN 8 WHEN 'Septiembre' THEN 9 WHEN 'Octubre' THEN 10 WHEN 'Noviembre' THEN 11 WHEN 'Diciembre' THEN 12 END) IS NOT NULL GROUP BY 1, 2, 3, 4),
t AS (SELECT *, CASE WHEN year = (SELECT max(year) FROM s) THEN 'test' ELSE 'train' END AS split FROM s),
l AS (SELECT 'area' AS column_name, area AS label FROM t WHERE split = 'train'
      UNION ALL SELECT 'month_num', month_num::VARCHAR FROM t WHERE split = 'train'),
f AS (SELECT column_name, label, count(*)::BIGINT AS frequency FROM l GROUP BY 1, 2),
idx AS (SELECT column_name, label, (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, label) - 1) AS i FROM f),
k AS (SELECT count(*) FILTER (WHERE column_name = 'area') AS ka, count(*) FILTER (WHERE column_name = 'month_num') AS km FROM f),
oh AS (SELECT t.area, t.year, t.month, t.split, coalesce(ia.i, k.ka)::INTEGER AS area_slot, (k.ka + 1)::INTEGER AS area_size,
              coalesce(im.i, k.km)::INTEGER AS month_slot, (k.km + 1)::INTEGER AS month_size
       FROM t CROSS JOIN k
       LEFT JOIN idx ia ON ia.column_name = 'area' AND ia.label = t.area
       LEFT JOIN idx im ON im.column_name = 'month_num' AND im.label = t.month_num::VARCHAR)
SELECT area, year, month, (area_size + month_size + 1)::INTEGER AS size,
       [area_slot, area_size + month_slot, area_size + month_size]::INTEGER[] AS indices,
       [1.0, 1.0, year::DOUBLE]::DOUBLE[] AS values
FROM oh
