-- People whose label has changed since their month was reported, because exports came late.
WITH closed AS (
    SELECT crew_id, period,
           round_even(sum(if(received_at::DATE - last_day(period) <= 7, thousandths, 0)) / 1000 * 100, 0) AS on_time
    FROM schedule_lines
    GROUP BY ALL
), averages AS (
    SELECT cohort, round_even(sum(on_time) / (100 * count(*)) * 100, 0) / 100 AS mean
    FROM outlier_labels JOIN closed USING (crew_id, period)
    WHERE on_time > 0
    GROUP BY ALL
)
SELECT crew_id, period, cohort, hours, label_fixed, on_time / 100 AS closing_hours,
       if(on_time > 0, mean, NULL) AS closing_average,
       CASE WHEN on_time = 0 THEN '0' WHEN closing_hours - mean > 10 THEN 'outlierAbove'
            WHEN closing_hours - mean < -10 THEN 'outlierBelow' ELSE 'distributedExponent' END AS closing_label,
       on_time != c AS own_hours_changed, if(on_time = 0, 'first_label', 'overturned') AS change
FROM primary_heads JOIN closed USING (crew_id, period) LEFT JOIN averages USING (cohort)
WHERE closing_label != label_fixed
