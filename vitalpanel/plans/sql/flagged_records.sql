-- The cleaned records with their tests against the table-wide two-sigma thresholds.
SELECT *,
       (life_expectancy < avg(life_expectancy) OVER () - 2 * stddev_samp(life_expectancy) OVER ())
           IS TRUE AS low_life_expectancy,
       (death_rate < avg(death_rate) OVER () - 2 * stddev_samp(death_rate) OVER ())
           IS TRUE AS low_death_rate,
       (death_rate > avg(death_rate) OVER () + 2 * stddev_samp(death_rate) OVER ())
           IS TRUE AS high_death_rate
FROM {clean_records}
