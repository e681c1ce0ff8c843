SELECT area_id, count(*)::INTEGER AS year_count,
       min(data_year) AS first_year, max(data_year) AS last_year,
       covar_pop(mean_life_expectancy, data_year) / nullif(var_pop(data_year), 0) AS slope,
       CASE WHEN min(mean_life_expectancy) < max(mean_life_expectancy)
            THEN corr(mean_life_expectancy, data_year) ^ 2
       END AS r2,
       avg(mean_life_expectancy) + slope * (last_year - avg(data_year) + 10) AS projection
FROM {area_years}
GROUP BY area_id
