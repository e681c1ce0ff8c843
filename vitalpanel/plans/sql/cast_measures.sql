SELECT record_id, life_expectancy, death_rate FROM {parsed_records}
