SELECT * FROM {parsed_records} WHERE life_expectancy IS NOT NULL
