SELECT data_year,
       avg(death_rate)::FLOAT AS mean_death_rate,
       avg(life_expectancy)::FLOAT AS mean_life_expectancy,
       (row_number() OVER (ORDER BY data_year NULLS FIRST))::INTEGER AS sort_position
FROM {clean_records}
GROUP BY data_year
