SELECT records.* REPLACE (races.preferred AS race, sexes.preferred AS sex)
FROM {clean_records} AS records
LEFT JOIN {label_variants} AS races ON races.dimension = 'race' AND races.spelling = race
LEFT JOIN {label_variants} AS sexes ON sexes.dimension = 'sex' AND sexes.spelling = sex
