SELECT area_id,
       avg(life_expectancy)::FLOAT AS mean_life_expectancy,
       avg(death_rate)::FLOAT AS mean_death_rate
FROM {clean_records}
GROUP BY area_id
