-- Outliers by the modified z-score, which extremes cannot distort.
WITH centred AS (
    SELECT *, median(c::DOUBLE) OVER (PARTITION BY cohort) AS middle FROM primary_heads
), spread AS (
    SELECT *, c - middle AS d, median(abs(c - middle)) OVER (PARTITION BY cohort) AS typical FROM centred
)
SELECT crew_id, period, cohort, hours, label_fixed, middle / 100 AS median_hours, typical / 100 AS mad,
       0.6745 * d / nullif(typical, 0) AS score,
       CASE WHEN typical = 0 THEN '0' WHEN 6745 * d > 35000 * typical THEN 'outlierAbove'
            WHEN 6745 * d < -35000 * typical THEN 'outlierBelow' ELSE 'distributedExponent' END AS label
FROM spread
