-- Project each person's gap from the first half of the month, and see whether it came true.
WITH halves AS (
    SELECT crew_id, period, round_even(sum(if(day(flight_date) <= 15, thousandths, 0)) / 1000 * 100, 0) AS half
    FROM schedule_lines
    GROUP BY ALL
), compared AS (
    SELECT *, round_even(sum(half) OVER peers / (100 * count(*) OVER peers) * 100, 0) AS half_mean
    FROM primary_heads JOIN halves USING (crew_id, period)
    WINDOW peers AS (PARTITION BY cohort)
)
SELECT crew_id, period, cohort, label_fixed, half / 100 AS half_hours, half_mean / 100 AS half_average,
       (half - half_mean) * day(last_day(period)) / 1500 AS projected_gap,
       CASE WHEN projected_gap > 10 THEN 'outlierAbove' WHEN projected_gap < -10 THEN 'outlierBelow'
            ELSE 'distributedExponent' END AS warning,
       warning = label_fixed AS came_true
FROM compared
