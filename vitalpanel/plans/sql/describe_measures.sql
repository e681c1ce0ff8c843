SELECT measure, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value,
       mean_value - 2 * stddev_value AS low_threshold
FROM {measure_values}
GROUP BY measure
