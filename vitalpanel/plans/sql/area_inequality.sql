WITH ranked AS (
    SELECT data_year, mean_life_expectancy AS life,
           row_number() OVER (peers ORDER BY life) - 1 AS lower_areas,
           count(*) OVER peers - 1 - lower_areas AS higher_areas
    FROM {area_years}
    WINDOW peers AS (PARTITION BY data_year)
)
SELECT data_year, count(*) AS area_count, avg(life) AS mean_of_areas,
       stddev_samp(life) AS stddev_of_areas,
       sum((lower_areas - higher_areas) * life) / count(*) / nullif(sum(life), 0) AS gini
FROM ranked
GROUP BY data_year
