-- Each assignable person's month with their label and every line behind their hours.
WITH flown AS (
    SELECT Crew AS crew_id, date_trunc('month', "DATE")::DATE AS period,
           list({'export_id': export_id, 'line_no': line_no, 'flight_date': "DATE", 'flt': FLT, 'dep': DEP, 'arr': ARR,
                 'block_hours': BLOCK_DEC} ORDER BY "DATE", STD NULLS LAST, export_id, line_no) AS legs
    FROM leg_details_report
    GROUP BY ALL
)
SELECT crew_id, period, crew_name, cohort, hours, average, label_fixed, legs
FROM primary_heads
JOIN (SELECT roster_line, crew_name FROM roster_rows) USING (roster_line)
JOIN flown USING (crew_id, period)
