SELECT * FROM {clean_records} ORDER BY record_id LIMIT 20
