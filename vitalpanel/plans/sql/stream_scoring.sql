SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at))::DATE AS request_day, prediction
FROM scoring_requests JOIN {score_with_saved_model} USING (request_id)
WHERE status = 'scored'
