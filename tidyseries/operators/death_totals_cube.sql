-- Deaths of detail rows at every level over area, year, sex and age group; NULL means all values.
WITH detail AS (
  SELECT trim(coalesce(area, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS area, year,
         replace(replace(trim(coalesce(sex, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 'a�o', 'año'), 'A�o', 'Año') AS sex,
         replace(replace(trim(coalesce(age_group, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 'a�o', 'año'), 'A�o', 'Año') AS age_group, deaths
  FROM death_facts)
SELECT area, year, sex, age_group, sum(deaths)::BIGINT AS deaths
FROM detail WHERE area <> 'Total' AND sex <> 'Total' AND age_group <> 'Total'
GROUP BY CUBE (area, year, sex, age_group)
