SELECT measure AS series, data_year,
       (row_number() OVER (PARTITION BY measure ORDER BY data_year))::INTEGER AS point_no,
       avg(value)::FLOAT AS mean_value
FROM {measure_values}
WHERE data_year IS NOT NULL
GROUP BY measure, data_year
