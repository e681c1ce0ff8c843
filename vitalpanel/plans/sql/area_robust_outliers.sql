WITH centred AS (
    SELECT area_id, measure, value,
           median(value) OVER (PARTITION BY area_id, measure) AS median_value
    FROM {measure_values}
    WHERE area_id IS NOT NULL AND isfinite(value)
), scaled AS (
    SELECT *, median(abs(value - median_value)) OVER (PARTITION BY area_id, measure) AS mad
    FROM centred
)
SELECT area_id, measure, count(*) AS value_count, median_value, mad,
       count(*) FILTER (mad > 0 AND value < median_value - 3 * 1.4826 * mad) AS low_count,
       count(*) FILTER (mad > 0 AND value > median_value + 3 * 1.4826 * mad) AS high_count
FROM scaled
GROUP BY ALL
