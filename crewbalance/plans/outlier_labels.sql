-- Every head with its z-score and its label under each of the four rules.
WITH compared AS (
    SELECT roster_line, crew_id, h.period, base, ac, pos, h.cohort, hours,
           if(pos IN ('CPT', 'FO'), 'cockpit', 'cabin') AS crew_type,
           coalesce(average, 0) AS average, coalesce(sd, 0) AS sd
    FROM roster_hours h LEFT JOIN cohort_statistics USING (cohort)
    WHERE eligible AND pos IN ('CPT', 'FO', 'FA1', 'FA')
), sided AS (
    SELECT *, abs(hours - average) AS gap, if(hours >= average, 'outlierAbove', 'outlierBelow') AS side FROM compared
)
SELECT * EXCLUDE (gap, side),
       (hours - average) / nullif(sd, 0) AS zscore,
       if(gap > 10, side, 'distributedExponent') AS label_fixed,
       if(gap > 1.28::DOUBLE * sd, side, 'distributedExponent') AS label_sd1,
       if(gap > 2 * sd, side, 'distributedExponent') AS label_sd2,
       if(gap > 3 * sd, side, 'distributedExponent') AS label_sd3,
       cohort IS NOT NULL
           AND row_number() OVER (PARTITION BY crew_id, period ORDER BY cohort IS NULL, roster_line) = 1 AS is_primary
FROM sided
