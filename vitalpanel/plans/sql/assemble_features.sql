SELECT record_id, year_value::DOUBLE AS year_value, death_rate::DOUBLE AS death_rate,
       sex_code, race_code
FROM {usable_records}
