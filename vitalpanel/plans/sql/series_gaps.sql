WITH steps AS (
    SELECT area_id, data_year,
           lead(data_year) OVER (PARTITION BY area_id ORDER BY data_year) AS next_year
    FROM {area_years}
)
SELECT area_id, data_year + 1 AS gap_start, next_year - 1 AS gap_end,
       next_year::BIGINT - data_year - 1 AS missing_years
FROM steps
WHERE missing_years > 0
