SELECT count(*) AS rows_read, count(life_expectancy) AS rows_kept FROM {parsed_records}
