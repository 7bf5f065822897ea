-- Monthly deaths per area against a fifth of the same month's deaths in the five years before.
WITH named AS (SELECT trim(area, ' ') AS area, year, list_position(['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'], trim(month, ' '))::INTEGER AS month_num, deaths
               FROM death_facts),
series AS (SELECT area, year, month_num, sum(deaths)::BIGINT AS total FROM named WHERE month_num > 0 GROUP BY ALL),
scored AS (SELECT s.area, s.year, s.month_num, s.total, coalesce(sum(p.total), 0) / 5.0::DOUBLE AS expected
           FROM series s LEFT JOIN series p ON p.area = s.area AND p.month_num = s.month_num
                                           AND p.year BETWEEN s.year - 5 AND s.year - 1
           GROUP BY ALL)
SELECT area, year, month_num, total, expected, total - expected AS excess,
       CASE WHEN expected > 0 THEN total / expected END AS ratio
FROM scored WHERE year >= (SELECT min(year) + 5 FROM series)
