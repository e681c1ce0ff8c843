SELECT record_id, label, year_value, death_rate, sex_code, race_code,
       norm_year, norm_death_rate, norm_sex_code, norm_race_code
FROM {usable_records}
