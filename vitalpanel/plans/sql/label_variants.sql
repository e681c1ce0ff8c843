WITH spellings AS (
    SELECT dimension, spelling, count(*) AS row_count
    FROM (
        SELECT unnest(['race', 'sex']) AS dimension, unnest([race, sex]) AS spelling
        FROM mortality_records
    )
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       first_value(spelling) OVER (variants ORDER BY row_count DESC, spelling) AS preferred,
       count(*) OVER variants AS variant_count,
       (sum(row_count) OVER variants)::BIGINT AS variant_rows
FROM spellings
WINDOW variants AS (PARTITION BY dimension, nfc_normalize(lower(trim(spelling, ' '))))
