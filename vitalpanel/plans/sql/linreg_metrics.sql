SELECT split, count(*) AS row_count, sqrt(avg(residual ^ 2)) AS rmse, avg(residual ^ 2) AS mse,
       1 - mse / nullif(var_pop(label), 0) AS r2
FROM {predicted_records}
GROUP BY split
