SELECT race, sex, mean_life_expectancy, mean_death_rate FROM {race_sex_stats}
