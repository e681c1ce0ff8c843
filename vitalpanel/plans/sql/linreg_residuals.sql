SELECT record_id, label, prediction, residual FROM {predicted_records} WHERE split = 'train'
