-- Each crew member's year on one line. A month without any line is null, which differs from 0.
WITH flown AS (
    SELECT crew_id, year(period)::INT AS year_no, map_from_entries(list((month(period), hundredths / 100))) AS m,
           count(*) FILTER (hundredths > 0) AS months_flown, sum(hundredths) / 100 AS total_hours,
           first(month(period) ORDER BY hundredths DESC, period)::INT AS peak_month
    FROM monthly_totals
    WHERE crew_id NOT IN ('0', '')
    GROUP BY ALL
)
SELECT crew_id, year_no, m[1] AS m01, m[2] AS m02, m[3] AS m03, m[4] AS m04, m[5] AS m05, m[6] AS m06, m[7] AS m07,
       m[8] AS m08, m[9] AS m09, m[10] AS m10, m[11] AS m11, m[12] AS m12, months_flown, total_hours, peak_month
FROM flown
