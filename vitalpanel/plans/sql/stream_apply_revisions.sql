SELECT record_id, revision_id, revision_count, withdrawn IS TRUE AS is_withdrawn,
       area_id, data_year, race, sex, life_expectancy, death_rate
FROM {winning_revisions}
JOIN (
    SELECT record_id, count(DISTINCT revision_id) AS revision_count
    FROM mortality_revisions
    GROUP BY record_id
) USING (record_id)
