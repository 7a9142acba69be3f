-- Judge everyone again on clean hours, and tell real outliers from artifacts and hidden ones.
WITH clean AS (
    SELECT crew_id, period, round_even(sum(if(kept AND block_own, thousandths, 0)) / 1000 * 100, 0) AS clean
    FROM current_lines l JOIN flight_legs f ON f.export_id = l.export_id AND f.line_no = l.leg_line
    GROUP BY ALL
), averages AS (
    SELECT cohort, round_even(sum(clean) / (100 * count(*)) * 100, 0) / 100 AS mean
    FROM outlier_labels JOIN clean USING (crew_id, period)
    WHERE clean.clean > 0
    GROUP BY ALL
)
SELECT crew_id, period, cohort, hours, label_fixed, clean.clean / 100 AS clean_hours,
       if(clean_hours > 0, mean, NULL) AS clean_average,
       CASE WHEN clean_hours = 0 THEN '0' WHEN clean_hours - mean > 10 THEN 'outlierAbove'
            WHEN clean_hours - mean < -10 THEN 'outlierBelow' ELSE 'distributedExponent' END AS clean_label,
       CASE WHEN clean_label = label_fixed THEN 'confirmed' WHEN flagged THEN 'artifact' ELSE 'hidden' END AS verdict
FROM primary_heads JOIN clean USING (crew_id, period) LEFT JOIN averages USING (cohort)
WHERE flagged OR clean_label LIKE 'outlier%'
