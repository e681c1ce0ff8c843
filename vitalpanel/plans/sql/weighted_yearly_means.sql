SELECT data_year, count(*) AS row_count, count(weight) AS weighted_count,
       coalesce(sum(weight), 0)::BIGINT AS weight_sum,
       weighted_avg(life_expectancy::DOUBLE, weight) AS mean_life_expectancy,
       weighted_avg(death_rate::DOUBLE, weight) AS mean_death_rate
FROM {weighted_records}
GROUP BY data_year
