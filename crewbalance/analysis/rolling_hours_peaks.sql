-- Per crew month, the highest hours in 7 and in 28 days that end on one of its flying days.
WITH totals AS (
    SELECT crew_id, period, flight_date,
           sum(sum(thousandths)) OVER (PARTITION BY crew_id ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
               AS short,
           sum(sum(thousandths)) OVER (PARTITION BY crew_id ORDER BY flight_date RANGE INTERVAL 27 DAYS PRECEDING)
               AS long
    FROM schedule_lines
    WHERE period IS NOT NULL AND crew_id NOT IN ('0', '')
    GROUP BY crew_id, period, flight_date
)
SELECT crew_id, period, count(*) AS flying_days, max(short) / 1000 AS peak_7, max(long) / 1000 AS peak_28,
       first(flight_date ORDER BY long DESC, flight_date) AS peak_28_date,
       count(*) FILTER (long > 100000) AS days_over_100
FROM totals
GROUP BY ALL
