SELECT file_id,
       count(is_missing) AS rows_read,
       count(life_expectancy) AS rows_loaded,
       count(*) FILTER (is_missing) AS rows_missing,
       count(*) FILTER (NOT is_missing AND life_expectancy IS NULL) AS rows_unreadable,
       count(life_expectancy) FILTER (
           data_year IS NULL OR race IS NULL OR sex IS NULL OR death_rate IS NULL
       ) AS loaded_incomplete
FROM (SELECT DISTINCT file_id FROM mortality_csv_lines)
LEFT JOIN {parsed_lines} USING (file_id)
GROUP BY file_id
