SELECT record_id, bucket, split FROM {usable_records}
