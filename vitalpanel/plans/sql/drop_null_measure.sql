SELECT record_id, life_expectancy, death_rate FROM {clean_records}
