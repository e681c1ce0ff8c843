SELECT race, sex, stddev_life_expectancy, stddev_death_rate FROM {race_sex_stats}
