-- The code of each race.
SELECT category AS race, code AS race_code FROM {index_vocabulary} WHERE dimension = 'race'
