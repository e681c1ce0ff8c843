SELECT record_id,
       TRY_CAST(trunc(TRY_CAST(data_year AS DOUBLE)) AS INTEGER) AS data_year,
       TRY_CAST(data_year AS FLOAT) AS year_value
FROM mortality_records
