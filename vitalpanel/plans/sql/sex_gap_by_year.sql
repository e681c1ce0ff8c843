WITH means AS (
    SELECT area_id, data_year, race, sex, avg(life_expectancy) AS life
    FROM {clean_records}
    GROUP BY ALL
), gaps AS (
    SELECT data_year, race, women.life - men.life AS gap
    FROM means AS women JOIN means AS men USING (area_id, data_year, race)
    WHERE women.sex = 'Female' AND men.sex = 'Male'
)
SELECT data_year, race, count(*) AS area_count, avg(gap) AS mean_gap, min(gap) AS min_gap,
       max(gap) AS max_gap, count(*) FILTER (gap < 0) AS male_ahead_count
FROM gaps
GROUP BY ALL
