SELECT race, sex, count(*) AS row_count, avg(label) AS mean_label,
       avg(prediction) AS mean_prediction, sqrt(avg(residual ^ 2)) AS rmse,
       avg(abs(residual)) AS mae
FROM {predicted_records}
WHERE split = 'test'
GROUP BY ALL
