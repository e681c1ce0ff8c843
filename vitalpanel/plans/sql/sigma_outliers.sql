SELECT * EXCLUDE (area_id, high_death_rate),
       row_number() OVER (ORDER BY data_year NULLS FIRST, record_id) AS sort_position
FROM {flagged_records}
WHERE low_life_expectancy OR low_death_rate
