SELECT record_id, norm_year, norm_death_rate, norm_sex_code, norm_race_code FROM {usable_records}
