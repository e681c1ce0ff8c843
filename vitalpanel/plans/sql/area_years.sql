-- The size and the means of each area in each year.
SELECT area_id, data_year, count(*) AS row_count,
       avg(life_expectancy) AS mean_life_expectancy, avg(death_rate) AS mean_death_rate
FROM {clean_records}
WHERE area_id IS NOT NULL AND data_year IS NOT NULL
GROUP BY ALL
