SELECT race, sex,
       avg(life_expectancy)::FLOAT AS mean_life_expectancy,
       avg(death_rate)::FLOAT AS mean_death_rate,
       TRY_CAST(round(stddev_samp(life_expectancy), 1) AS DECIMAL(3, 1)) AS stddev_life_expectancy,
       TRY_CAST(round(stddev_samp(death_rate), 1) AS DECIMAL(4, 1)) AS stddev_death_rate,
       (row_number() OVER (ORDER BY race NULLS FIRST, sex NULLS FIRST))::INTEGER AS sort_position
FROM {clean_records}
GROUP BY race, sex
