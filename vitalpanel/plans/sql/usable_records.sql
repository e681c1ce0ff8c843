-- The records that a model can learn from, with their features and their part of the split.
WITH typed AS (
    SELECT record_id, area_id, race, sex,
           TRY_CAST(life_expectancy AS FLOAT) AS label,
           TRY_CAST(data_year AS FLOAT) AS year_value,
           TRY_CAST(death_rate AS FLOAT) AS death_rate
    FROM mortality_records
)
SELECT *,
       nullif(sqrt(year_value ^ 2 + death_rate ^ 2 + sex_code ^ 2 + race_code ^ 2), 0) AS length,
       coalesce(year_value / length, 0) AS norm_year,
       coalesce(death_rate / length, 0) AS norm_death_rate,
       coalesce(sex_code / length, 0) AS norm_sex_code,
       coalesce(race_code / length, 0) AS norm_race_code,
       (('0x' || md5('42:' || record_id)[:8])::BIGINT % 10000)::INTEGER AS bucket,
       if(bucket < 7000, 'train', 'test') AS split
FROM typed JOIN {sex_codes} USING (sex) JOIN {race_codes} USING (race)
WHERE isfinite(label) AND isfinite(year_value) AND isfinite(death_rate)
