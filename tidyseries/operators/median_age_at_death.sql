-- Median age at death per area, year and sex and for all of them together, NULL meaning all values.
WITH clean AS (SELECT regexp_replace(area, '^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$', '', 'g') AS area, year,
                      regexp_replace(sex, '^[\s\x85\xa0]+|[\s\x85\xa0]+$', '', 'g') AS sex,
                      regexp_replace(age_group, '^[\s\x85\xa0]+|[\s\x85\xa0]+$', '', 'g') AS age_group, deaths FROM death_facts),
aged AS (SELECT area, year, sex, deaths, CASE
                  WHEN regexp_full_match(age_group, 'Menores de 1 a[ñ�]o') THEN 0
                  WHEN regexp_full_match(age_group, '1 a 4 a[ñ�]os') THEN 1
                  WHEN regexp_full_match(age_group, '85 a[ñ�]os y m[á�]s') THEN 85
                  WHEN list_contains([printf('%d a %d año', a, a + 4) FOR a IN range(5, 85, 5)], replace(age_group[:-2], '�', 'ñ'))
                       AND age_group[-1:] = 's' THEN split_part(age_group, ' ', 1)::INTEGER END AS low
         FROM clean WHERE area <> 'Total' AND sex <> 'Total'),
bands AS (SELECT area, year, sex, low, sum(deaths) AS own FROM aged WHERE low IS NOT NULL
          GROUP BY GROUPING SETS ((area, year, sex, low), (area, year, low), (area, sex, low), (year, sex, low),
                                  (area, low), (year, low), (sex, low), (low))),
running AS (SELECT *, sum(own) OVER (PARTITION BY area, year, sex) AS deaths,
                   sum(own) OVER (PARTITION BY area, year, sex ORDER BY low) AS until FROM bands)
SELECT area, year, sex, deaths::BIGINT AS deaths,
       low + (deaths / 2 - (until - own)) / own * CASE low WHEN 0 THEN 1 WHEN 1 THEN 4 WHEN 85 THEN 0 ELSE 5 END::DOUBLE AS median_age
FROM running WHERE until - own < deaths / 2 AND until >= deaths / 2
