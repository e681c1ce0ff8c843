WITH finite AS (
    SELECT * FROM {measure_values} WHERE isfinite(value)
), boxes AS (
    SELECT measure, data_year, count(*) AS value_count, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM finite
    GROUP BY ALL
)
SELECT boxes.*,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS below_count,
       count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS above_count
FROM boxes JOIN finite USING (measure, data_year)
GROUP BY ALL
