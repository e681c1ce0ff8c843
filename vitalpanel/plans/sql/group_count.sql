SELECT dimension, category, count(category) AS outlier_count
FROM (
    SELECT unnest(['race', 'sex']) AS dimension, unnest([race, sex]) AS category
    FROM {sigma_outliers}
)
GROUP BY ALL
