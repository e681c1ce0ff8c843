SELECT * EXCLUDE (file_id) FROM {csv_scan}
