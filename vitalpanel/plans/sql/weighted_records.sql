-- The cleaned records, each with its population if a positive one is known.
SELECT * FROM {clean_records}
LEFT JOIN (
    SELECT DISTINCT record_id, population AS weight FROM record_populations WHERE population > 0
) USING (record_id)
