WITH vectors AS (
    SELECT record_id,
           unnest(['raw', 'normalised']) AS feature_set,
           unnest([[year_value, death_rate, sex_code, race_code, label],
                   [norm_year, norm_death_rate, norm_sex_code, norm_race_code, label]]) AS vector
    FROM {usable_records}
), cells AS (
    SELECT record_id, feature_set, unnest(range(5)) AS place, unnest(vector) AS value,
           unnest(['year', 'death_rate', 'sex_code', 'race_code', 'label']) AS name
    FROM vectors
)
SELECT feature_set, a.name AS variable_a, b.name AS variable_b, count(*) AS row_count,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (record_id, feature_set)
WHERE a.place < b.place
GROUP BY ALL
