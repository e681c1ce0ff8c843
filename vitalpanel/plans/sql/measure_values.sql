-- The cleaned records with one row per measure, also where its value is null.
SELECT record_id, area_id, data_year, race, sex,
       unnest(['life_expectancy', 'death_rate']) AS measure,
       unnest([life_expectancy, death_rate])::DOUBLE AS value
FROM {clean_records}
