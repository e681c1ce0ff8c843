WITH bars AS (
    SELECT measure, race, sex, avg(value)::FLOAT AS mean_value
    FROM {measure_values}
    WHERE race IS NOT NULL AND sex IS NOT NULL
    GROUP BY ALL
)
SELECT measure, race, sex,
       (dense_rank() OVER (ORDER BY race))::INTEGER AS category_no,
       (dense_rank() OVER (ORDER BY sex))::INTEGER AS series_no,
       mean_value
FROM (SELECT DISTINCT measure, race FROM bars)
JOIN (SELECT DISTINCT measure, sex FROM bars) USING (measure)
LEFT JOIN bars USING (measure, race, sex)
