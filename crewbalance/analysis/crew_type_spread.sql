-- The true spread of cockpit and cabin hours, split into its parts within and between cohorts.
WITH centred AS (
    SELECT *, avg(c) OVER (PARTITION BY cohort) AS of_cohort, avg(c) OVER (PARTITION BY period, crew_type) AS of_type
    FROM primary_heads
)
SELECT period, crew_type, count(*) AS heads, count(DISTINCT cohort) AS cohorts, avg(c) / 100 AS mean_hours,
       stddev_samp(c) / 100 AS true_sd, sum((c - of_cohort) ** 2) / 10000 AS within_squares,
       sum((of_cohort - of_type) ** 2) / 10000 AS between_squares,
       between_squares / nullif(within_squares + between_squares, 0) AS between_share
FROM centred
GROUP BY period, crew_type
