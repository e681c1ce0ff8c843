WITH guesses AS (
    SELECT record_id, measure, data_year, value::FLOAT AS measure_value, median AS peer_median,
           value_count AS peer_count, unnest([-2, -1, 1, 2]) AS shift
    FROM {measure_values} JOIN {yearly_quartiles} USING (measure, data_year)
)
SELECT *, measure_value * 10 ^ shift AS mended_value
FROM guesses
WHERE mended_value > peer_median / 1.5 AND mended_value < peer_median * 1.5
