SELECT record_id, measure, data_year, race, sex,
       value::FLOAT AS measure_value,
       avg(value) OVER cohort AS cohort_mean,
       stddev_samp(value) OVER cohort AS cohort_stddev,
       (value - cohort_mean) / nullif(cohort_stddev, 0) AS z_score
FROM {measure_values}
WHERE data_year IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
WINDOW cohort AS (PARTITION BY measure, data_year, race, sex)
QUALIFY abs(z_score) > 2
