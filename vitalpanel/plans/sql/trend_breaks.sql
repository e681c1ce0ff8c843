WITH points AS (
    SELECT area_id, data_year::DOUBLE AS x, mean_life_expectancy AS y FROM {area_years}
), sides AS (
    SELECT area_id, breaks.x AS break_year, points.x < breaks.x AS is_before, points.x, points.y
    FROM points JOIN points AS breaks USING (area_id)
    WHERE isfinite(points.y) AND isfinite(breaks.y)
), residuals AS (
    SELECT *,
           regr_slope(y, x) OVER side AS slope,
           y - regr_intercept(y, x) OVER side - slope * x AS from_own_line,
           y - regr_intercept(y, x) OVER whole - regr_slope(y, x) OVER whole * x AS from_one_line
    FROM sides
    WINDOW whole AS (PARTITION BY area_id, break_year),
           side AS (PARTITION BY area_id, break_year, is_before)
), best_breaks AS (
    SELECT area_id, break_year::INTEGER AS break_year,
           max(slope) FILTER (is_before) AS slope_before,
           max(slope) FILTER (NOT is_before) AS slope_after,
           1 - sum(from_own_line ^ 2) / sum(from_one_line ^ 2) AS error_removed
    FROM residuals
    GROUP BY area_id, break_year
    HAVING least(count(*) FILTER (is_before), count(*) FILTER (NOT is_before)) >= 5
       AND sum(from_one_line ^ 2) > sum((y / 2 ^ 23) ^ 2)
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY error_removed DESC, break_year) = 1
), areas AS (
    SELECT area_id,
           (count(*) FILTER (isfinite(y)))::INTEGER AS year_count,
           (count(*) FILTER (NOT isfinite(y)))::INTEGER AS ignored_count
    FROM points
    GROUP BY area_id
)
SELECT * FROM areas LEFT JOIN best_breaks USING (area_id)
