-- Facts whose damaged areas take the only sound label that fits, tried against all labels.
WITH clean AS (SELECT * REPLACE (trim(area, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS area) FROM death_facts),
labels AS (SELECT DISTINCT area FROM clean),
fits AS (SELECT d.area AS damaged, min(s.area) AS repaired
         FROM labels d JOIN labels s ON contains(d.area, '�') AND NOT contains(s.area, '�') AND length(d.area) = length(s.area)
         WHERE len(list_filter(range(1, length(d.area) + 1), lambda i:
                   CASE WHEN d.area[i] = '�' THEN unicode(s.area[i]) < 128 ELSE d.area[i] <> s.area[i] END)) = 0
         GROUP BY d.area HAVING count(*) = 1)
SELECT sex, age_group, coalesce(repaired, area) AS area, year, month, deaths FROM clean LEFT JOIN fits ON area = damaged
