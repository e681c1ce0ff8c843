SELECT race, sex,
       count(*) AS row_count,
       count(*) FILTER (low_life_expectancy) AS low_life_count,
       count(*) FILTER (high_death_rate) AS high_rate_count,
       count(*) FILTER (low_life_expectancy OR high_death_rate) AS flagged_count,
       100 * flagged_count / row_count AS flagged_percent,
       100 * flagged_count / nullif(sum(flagged_count) OVER (), 0) AS share_percent
FROM {flagged_records}
GROUP BY race, sex
