-- The weights of the elastic net with penalty 0.3 and L1 share 0.8, by coordinate descent on the
-- standardised features. c are their correlations and r their correlations with the label.
WITH RECURSIVE train (x1, x2, x3, x4, y) AS (
    SELECT norm_year, norm_death_rate, norm_sex_code, norm_race_code, label::DOUBLE
    FROM {usable_records}
    WHERE split = 'train'
), sweeps AS (
    SELECT struct_pack(
               c12 := corr(x1, x2), c13 := corr(x1, x3), c14 := corr(x1, x4),
               c23 := corr(x2, x3), c24 := corr(x2, x4), c34 := corr(x3, x4),
               r1 := corr(x1, y), r2 := corr(x2, y), r3 := corr(x3, y), r4 := corr(x4, y),
               l1 := 0.3 * 0.8 / stddev_pop(y), shrink := 1 + 0.3 * 0.2 / stddev_pop(y)
           ) AS p,
           0 AS sweep, [0, 0, 0, 0]::DOUBLE[] AS b
    FROM train
    UNION ALL
    SELECT p, sweep + 1, [b1, b2, b3, (z4 - least(greatest(z4, -p.l1), p.l1)) / p.shrink]
    FROM (SELECT *, (z3 - least(greatest(z3, -p.l1), p.l1)) / p.shrink AS b3,
                 p.r4 - p.c14 * b1 - p.c24 * b2 - p.c34 * b3 AS z4
    FROM (SELECT *, (z2 - least(greatest(z2, -p.l1), p.l1)) / p.shrink AS b2,
                 p.r3 - p.c13 * b1 - p.c23 * b2 - p.c34 * b[4] AS z3
    FROM (SELECT *, (z1 - least(greatest(z1, -p.l1), p.l1)) / p.shrink AS b1,
                 p.r2 - p.c12 * b1 - p.c23 * b[3] - p.c24 * b[4] AS z2
    FROM (SELECT *, p.r1 - p.c12 * b[2] - p.c13 * b[3] - p.c14 * b[4] AS z1
    FROM sweeps WHERE sweep < 1500))))
)
SELECT (SELECT arg_max(b, sweep) FROM sweeps)[1] * stddev_pop(y) / stddev_pop(x1) AS w1,
       (SELECT arg_max(b, sweep) FROM sweeps)[2] * stddev_pop(y) / stddev_pop(x2) AS w2,
       (SELECT arg_max(b, sweep) FROM sweeps)[3] * stddev_pop(y) / stddev_pop(x3) AS w3,
       (SELECT arg_max(b, sweep) FROM sweeps)[4] * stddev_pop(y) / stddev_pop(x4) AS w4,
       [avg(x1), avg(x2), avg(x3), avg(x4)] AS feature_means,
       avg(y) AS label_mean
FROM train
