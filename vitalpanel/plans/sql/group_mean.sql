SELECT dimension, category, mean_life_expectancy, mean_death_rate FROM {category_stats}
