SELECT * EXCLUDE (is_missing) FROM {parsed_lines} WHERE life_expectancy IS NOT NULL
