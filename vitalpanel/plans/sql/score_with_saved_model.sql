SELECT id AS request_id, status, sex_code, race_code, prediction
FROM {scored_inputs}
WHERE source = 'request'
