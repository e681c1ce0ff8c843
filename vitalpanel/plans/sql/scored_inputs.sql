-- The status, codes and prediction of every distinct request, revision and record.
WITH given (source, id, data_year, death_rate, sex, race) AS (
    SELECT 'request', request_id, data_year, death_rate, sex, race FROM scoring_requests
    UNION
    SELECT 'revision', revision_id, data_year, death_rate, sex, race FROM mortality_revisions
    UNION
    SELECT 'record', record_id, data_year, death_rate, sex, race FROM mortality_records
), coded AS (
    SELECT source, id, sex_code, race_code,
           [TRY_CAST(data_year AS FLOAT), TRY_CAST(death_rate AS FLOAT), sex_code, race_code] AS x,
           (SELECT coefficients FROM {fitted_model}) AS w,
           (SELECT intercept FROM {fitted_model}) AS intercept
    FROM given LEFT JOIN {sex_codes} USING (sex) LEFT JOIN {race_codes} USING (race)
)
SELECT source, id, sex_code, race_code,
       CASE WHEN isfinite(x[1]) IS NOT TRUE THEN 'bad_year'
            WHEN isfinite(x[2]) IS NOT TRUE THEN 'bad_death_rate'
            WHEN sex_code IS NULL THEN 'unknown_sex'
            WHEN race_code IS NULL THEN 'unknown_race'
            ELSE 'scored'
       END AS status,
       CASE WHEN status = 'scored' THEN intercept + coalesce(
           (w[1] * x[1] + w[2] * x[2] + w[3] * x[3] + w[4] * x[4])
               / nullif(sqrt(x[1] ^ 2 + x[2] ^ 2 + x[3] ^ 2 + x[4] ^ 2), 0),
           0
       ) END AS prediction
FROM coded
