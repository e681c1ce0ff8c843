SELECT *,
       (100 * outlier_count / nullif(sum(outlier_count) OVER pie, 0))::FLOAT AS percent,
       (row_number() OVER (pie ORDER BY outlier_count DESC, category))::INTEGER AS sort_position
FROM {group_count}
WINDOW pie AS (PARTITION BY dimension)
