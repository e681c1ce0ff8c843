SELECT min(mean_death_rate) AS min_mean_death_rate,
       max(mean_death_rate) AS max_mean_death_rate,
       min(mean_life_expectancy) AS min_mean_life_expectancy,
       max(mean_life_expectancy) AS max_mean_life_expectancy
FROM {yearly_means}
