-- The cleaned records, once under their race and once under their sex.
SELECT unnest(['race', 'sex']) AS dimension, unnest([race, sex]) AS category,
       life_expectancy, death_rate
FROM {clean_records}
