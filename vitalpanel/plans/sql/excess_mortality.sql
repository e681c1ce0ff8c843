WITH reports AS (
    SELECT DISTINCT * EXCLUDE (record_id) FROM {weighted_records}
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(death_rate)
), cells AS (
    SELECT area_id, data_year, race, sex, sum(weight) AS population,
           weighted_avg(death_rate::DOUBLE, weight) AS rate
    FROM reports
    GROUP BY area_id, data_year, race, sex
), compared AS (
    SELECT cells.*, avg(earlier.rate) AS expected_rate
    FROM cells LEFT JOIN cells AS earlier
      ON (earlier.area_id, earlier.race, earlier.sex) = (cells.area_id, cells.race, cells.sex)
     AND cells.data_year::BIGINT - earlier.data_year BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT data_year, race, sex, count(*) AS cell_count, count(expected_rate) AS matched_count,
       (sum(population) FILTER (expected_rate IS NOT NULL))::BIGINT AS matched_population,
       sum(population * rate / 1e5) FILTER (expected_rate IS NOT NULL) AS observed_deaths,
       sum(population * expected_rate / 1e5) AS expected_deaths,
       if(expected_deaths > 0, observed_deaths / expected_deaths, NULL) AS death_ratio
FROM compared
GROUP BY data_year, race, sex
