SELECT measure, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM {measure_values} SEMI JOIN {sigma_outliers} USING (record_id)
GROUP BY measure
