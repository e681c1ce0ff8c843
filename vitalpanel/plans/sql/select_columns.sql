SELECT record_id, data_year, death_rate, life_expectancy FROM {parsed_records}
