-- All records with year and measures typed; text that is no number is null.
SELECT record_id, area_id,
       TRY_CAST(trunc(TRY_CAST(data_year AS DOUBLE)) AS INTEGER) AS data_year,
       race, sex,
       TRY_CAST(life_expectancy AS FLOAT) AS life_expectancy,
       TRY_CAST(death_rate AS FLOAT) AS death_rate
FROM mortality_records
