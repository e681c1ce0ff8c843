WITH versions AS (
    SELECT false AS is_new, data_year, race, sex, life_expectancy, death_rate FROM mortality_records
    UNION ALL
    SELECT true, data_year, race, sex, life_expectancy, death_rate FROM {merge_revisions}
), typed AS (
    SELECT is_new, race, sex,
           TRY_CAST(trunc(TRY_CAST(data_year AS DOUBLE)) AS INTEGER) AS data_year,
           TRY_CAST(life_expectancy AS FLOAT) AS life, TRY_CAST(death_rate AS FLOAT) AS rate
    FROM versions
)
SELECT data_year, race, sex,
       count(*) FILTER (NOT is_new) AS old_count,
       count(*) FILTER (is_new) AS new_count,
       avg(life) FILTER (NOT is_new) AS old_mean_life_expectancy,
       avg(life) FILTER (is_new) AS new_mean_life_expectancy,
       avg(rate) FILTER (NOT is_new) AS old_mean_death_rate,
       avg(rate) FILTER (is_new) AS new_mean_death_rate
FROM typed
WHERE life IS NOT NULL
GROUP BY ALL
