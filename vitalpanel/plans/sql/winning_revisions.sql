-- The revision of each record that was made last.
SELECT *
FROM mortality_revisions
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC
) = 1
