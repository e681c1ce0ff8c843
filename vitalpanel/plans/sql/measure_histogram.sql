WITH bins AS (
    SELECT measure, floor(value / width) * width AS bin_start, count(*) AS value_count
    FROM (SELECT *, if(measure = 'death_rate', 50, 1) AS width FROM {measure_values})
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT *,
       100 * value_count / sum(value_count) OVER whole AS percent,
       100 * sum(value_count) OVER (whole ORDER BY bin_start) / sum(value_count) OVER whole
           AS cumulative_percent
FROM bins
WINDOW whole AS (PARTITION BY measure)
