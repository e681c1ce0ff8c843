SELECT record_id, sex, race, sex_code, race_code FROM {usable_records}
