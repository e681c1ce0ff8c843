SELECT count(*) AS row_count,
       count(*) FILTER (split = 'train') AS train_count,
       count(*) FILTER (split = 'test') AS test_count
FROM {usable_records}
