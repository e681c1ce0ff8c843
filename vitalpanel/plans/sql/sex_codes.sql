-- The code of each sex.
SELECT category AS sex, code AS sex_code FROM {index_vocabulary} WHERE dimension = 'sex'
