SELECT dimension, category, count(*) AS row_count,
       (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, category) - 1)::DOUBLE
           AS code
FROM {category_rows}
WHERE category IS NOT NULL
GROUP BY dimension, category
