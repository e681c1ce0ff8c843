WITH by_factor AS (
    SELECT measure, value,
           unnest(['data_year', 'race', 'sex', 'area_id']) AS factor,
           unnest([data_year::VARCHAR, race, sex, area_id::VARCHAR]) AS level
    FROM {measure_values}
), centred AS (
    SELECT *,
           avg(value) OVER (PARTITION BY measure, factor, level) AS group_mean,
           avg(value) OVER (PARTITION BY measure, factor) AS overall_mean
    FROM by_factor
    WHERE value IS NOT NULL AND level IS NOT NULL
)
SELECT measure, factor, count(*) AS value_count, count(DISTINCT level) AS group_count,
       sum((group_mean - overall_mean) ^ 2) AS between_ss,
       sum((value - group_mean) ^ 2) AS within_ss,
       between_ss / nullif(between_ss + within_ss, 0) AS explained_share
FROM centred
GROUP BY measure, factor
