SELECT area_id, data_year, race, sex,
       count(*) AS row_count,
       count(DISTINCT (life_expectancy, death_rate)) AS version_count,
       min(record_id) AS first_record_id,
       max(record_id) AS last_record_id,
       min(life_expectancy) AS min_life_expectancy,
       max(life_expectancy) AS max_life_expectancy
FROM {clean_records}
WHERE area_id IS NOT NULL AND data_year IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
