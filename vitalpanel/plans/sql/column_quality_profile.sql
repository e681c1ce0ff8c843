WITH cells AS (
    SELECT unnest(['data_year', 'race', 'sex', 'life_expectancy', 'death_rate']) AS column_name,
           unnest([given.data_year, given.race, given.sex, given.life_expectancy, given.death_rate])
               AS text,
           unnest([typed.data_year, 0, 0, typed.life_expectancy, typed.death_rate]) AS parsed
    FROM mortality_records AS given JOIN {parsed_records} AS typed USING (record_id)
)
SELECT column_name,
       count(*) AS row_count,
       count(*) - count(text) AS null_count,
       count(text) FILTER (parsed IS NULL) AS unreadable_count,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
       count(DISTINCT text) AS distinct_count,
       max(length(text))::INTEGER AS max_length
FROM cells
GROUP BY column_name
