WITH figures AS (
    SELECT DISTINCT revision_id, record_id,
           TRY_CAST(life_expectancy AS FLOAT) AS life_expectancy,
           TRY_CAST(death_rate AS FLOAT) AS death_rate
    FROM mortality_revisions
    WHERE withdrawn IS NOT TRUE
), flagged AS (
    SELECT *,
           (life_expectancy < (
               SELECT low_threshold FROM {describe_measures} WHERE measure = 'life_expectancy'
           )) IS TRUE AS low_life_expectancy,
           (death_rate < (
               SELECT low_threshold FROM {describe_measures} WHERE measure = 'death_rate'
           )) IS TRUE AS low_death_rate
    FROM figures
    WHERE life_expectancy IS NOT NULL
)
SELECT * FROM flagged WHERE low_life_expectancy OR low_death_rate
