SELECT dimension, category, stddev_life_expectancy, stddev_death_rate FROM {category_stats}
