SELECT record_id, area_id, data_year, race, sex, life_expectancy, death_rate, revision_id
FROM {winning_revisions}
WHERE withdrawn IS NOT TRUE
UNION ALL
SELECT record_id, area_id, data_year, race, sex, life_expectancy, death_rate, NULL
FROM mortality_records ANTI JOIN {winning_revisions} USING (record_id)
