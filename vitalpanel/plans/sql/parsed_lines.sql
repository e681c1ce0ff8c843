-- All data lines of the CSV files, typed, and whether their life expectancy field was empty.
SELECT file_id,
       TRY_CAST(trunc(TRY_CAST(data_year AS DOUBLE)) AS INTEGER) AS data_year,
       race, sex,
       TRY_CAST(life_expectancy AS FLOAT) AS life_expectancy,
       TRY_CAST(death_rate AS FLOAT) AS death_rate,
       life_expectancy IS NULL AS is_missing
FROM {csv_scan}
