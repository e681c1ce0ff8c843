WITH means AS (
    SELECT race, sex, data_year, avg(life_expectancy) AS mean_life_expectancy
    FROM {clean_records}
    WHERE data_year IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN lag(data_year) OVER series = data_year::BIGINT - 1
            THEN mean_life_expectancy - lag(mean_life_expectancy) OVER series
       END AS change_from_prior,
       avg(mean_life_expectancy) OVER (series RANGE 4 PRECEDING) AS moving_mean,
       (count(*) OVER (series RANGE 4 PRECEDING))::INTEGER AS years_used
FROM means
WINDOW series AS (PARTITION BY race, sex ORDER BY data_year::BIGINT)
