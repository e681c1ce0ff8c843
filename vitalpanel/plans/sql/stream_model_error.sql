WITH outcomes AS (
    SELECT DISTINCT revision_id, make_timestamp(epoch_us(revised_at))::DATE AS revision_day,
           TRY_CAST(life_expectancy AS FLOAT) AS label, prediction
    FROM mortality_revisions JOIN {scored_inputs} ON source = 'revision' AND id = revision_id
    WHERE withdrawn IS NOT TRUE AND revised_at IS NOT NULL AND status = 'scored'
), days AS (
    SELECT revision_day, count(*) AS row_count, avg(label) AS mean_label,
           avg(prediction) AS mean_prediction, sqrt(avg((label - prediction) ^ 2)) AS rmse
    FROM outcomes
    WHERE isfinite(label)
    GROUP BY revision_day
)
SELECT *, rmse / (SELECT nullif(rmse, 0) FROM {linreg_metrics} WHERE split = 'train') AS rmse_ratio
FROM days
