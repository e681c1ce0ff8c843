SELECT record_id, year_value, death_rate, sex_code, race_code, label, prediction
FROM {predicted_records}
WHERE split = 'test'
