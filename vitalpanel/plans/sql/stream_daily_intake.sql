SELECT make_timestamp(epoch_us(reported_at))::DATE AS report_day,
       count(*) AS row_count,
       count(TRY_CAST(life_expectancy AS FLOAT)) AS kept_count,
       count(*) FILTER (delay > 86400) AS late_count,
       count(*) FILTER (delay < 0) AS early_count,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(reported_at)) / 1e6 AS delay FROM mortality_records
)
GROUP BY report_day
