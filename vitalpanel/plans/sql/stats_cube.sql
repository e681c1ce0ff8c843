SELECT ['year_race_sex', 'year_race', 'year_sex', 'year', 'race_sex', 'race', 'sex', 'all']
           [grouping(data_year, race, sex) + 1] AS grain,
       data_year, race, sex,
       count(*) AS row_count,
       count(death_rate) AS death_rate_count,
       avg(life_expectancy) AS mean_life_expectancy,
       stddev_samp(life_expectancy) AS stddev_life_expectancy,
       avg(death_rate) AS mean_death_rate,
       stddev_samp(death_rate) AS stddev_death_rate
FROM {clean_records}
GROUP BY CUBE (data_year, race, sex)
