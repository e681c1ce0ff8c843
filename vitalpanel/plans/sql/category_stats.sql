SELECT dimension, category,
       TRY_CAST(round(avg(life_expectancy), 1) AS DECIMAL(3, 1)) AS mean_life_expectancy,
       TRY_CAST(round(avg(death_rate), 1) AS DECIMAL(5, 1)) AS mean_death_rate,
       TRY_CAST(round(stddev_samp(life_expectancy), 1) AS DECIMAL(3, 1)) AS stddev_life_expectancy,
       TRY_CAST(round(stddev_samp(death_rate), 1) AS DECIMAL(4, 1)) AS stddev_death_rate,
       (row_number() OVER (PARTITION BY dimension ORDER BY category NULLS FIRST))::INTEGER
           AS sort_position
FROM {category_rows}
GROUP BY dimension, category
