SELECT data_year,
       (row_number() OVER (PARTITION BY data_year ORDER BY mean_life_expectancy, area_id))::INTEGER
           AS area_rank,
       area_id, row_count, mean_life_expectancy, mean_death_rate
FROM {area_years}
QUALIFY area_rank <= 10
