WITH given AS (
    SELECT false AS is_new, record_id AS id, data_year, death_rate, sex, race
    FROM mortality_records
    WHERE TRY_CAST(life_expectancy AS FLOAT) IS NOT NULL
    UNION
    SELECT true, request_id, data_year, death_rate, sex, race FROM scoring_requests
), stepped AS (
    SELECT is_new, sex, race,
           trunc(TRY_CAST(data_year AS FLOAT)::DOUBLE / 10) AS decade,
           trunc(TRY_CAST(death_rate AS FLOAT)::DOUBLE / 100) AS hundreds
    FROM given
), stacked AS (
    -- Adding zero times a step turns -0 into 0 and the infinities into NaN.
    SELECT is_new, unnest(['year', 'death_rate', 'sex', 'race']) AS input,
           unnest([decade + 0 * abs(decade), hundreds + 0 * abs(hundreds), NULL, NULL]) AS step,
           unnest([NULL, NULL, sex, race]) AS category
    FROM stepped
), levels AS (
    SELECT input, count(*) FILTER (NOT is_new) AS known, count(*) FILTER (is_new) AS new,
           known / sum(known) OVER (PARTITION BY input) AS known_share,
           new / sum(new) OVER (PARTITION BY input) AS new_share
    FROM stacked
    GROUP BY input, step, category
)
SELECT input, sum(known)::BIGINT AS known_count, sum(new)::BIGINT AS new_count,
       100 * sum(greatest(new_share - known_share, 0)) AS shift_percent,
       100 * sum(if(known = 0, new_share, 0)) AS unseen_percent
FROM levels
GROUP BY input
