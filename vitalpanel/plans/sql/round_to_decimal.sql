SELECT record_id,
       TRY_CAST(round(life_expectancy::DOUBLE, 1) AS DECIMAL(3, 1)) AS life_expectancy,
       TRY_CAST(round(death_rate::DOUBLE, 1) AS DECIMAL(5, 1)) AS death_rate
FROM {clean_records}
