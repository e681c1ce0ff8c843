SELECT race, sex, record_id,
       row_number() OVER (ORDER BY race NULLS FIRST, sex NULLS FIRST, record_id) AS sort_position
FROM {sigma_outliers}
