SELECT avg(life_expectancy) AS mean_life_expectancy,
       avg(death_rate) AS mean_death_rate,
       stddev_samp(life_expectancy) AS stddev_life_expectancy,
       stddev_samp(death_rate) AS stddev_death_rate
FROM {clean_records}
