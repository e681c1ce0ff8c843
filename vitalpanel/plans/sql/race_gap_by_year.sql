WITH compared AS (
    SELECT *, avg(life_expectancy) OVER peers AS peer_life, avg(death_rate) OVER peers AS peer_rate
    FROM {clean_records}
    WHERE data_year IS NOT NULL AND sex IS NOT NULL AND race IS NOT NULL
    WINDOW peers AS (PARTITION BY data_year, sex)
)
SELECT data_year, sex, race, count(*) AS row_count,
       avg(life_expectancy) - any_value(peer_life) AS life_gap,
       avg(death_rate) / nullif(any_value(peer_rate), 0) AS rate_ratio,
       (rank() OVER (PARTITION BY data_year, sex ORDER BY avg(life_expectancy) DESC))::INTEGER
           AS life_rank
FROM compared
GROUP BY data_year, sex, race
