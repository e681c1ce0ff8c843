SELECT record_id, if(life_expectancy IS NULL, 'missing', 'unreadable') AS reason,
       prediction AS imputed_life_expectancy
FROM mortality_records JOIN {scored_inputs} ON source = 'record' AND id = record_id
WHERE TRY_CAST(life_expectancy AS FLOAT) IS NULL
