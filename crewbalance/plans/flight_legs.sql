-- One row per flight leg, with true departure and arrival times and the size of its crew.
WITH crews AS (
    SELECT export_id, leg_line AS line_no, count(crew) AS crew_lines,
           count(DISTINCT crew_id) FILTER (crew_id NOT IN ('0', '')) AS assignments
    FROM schedule_lines
    GROUP BY ALL
)
SELECT export_id, line_no, l.flight_date, l.flt, l.reg, l.ac, l.dep, l.arr, block_minutes,
       own_block IS NOT NULL AS block_own,
       (own_clocks[3] - own_clocks[1] + 2160) % 1440 - 720 AS delay_minutes,
       l.flight_date + to_minutes(own_clocks[1] + coalesce(delay_minutes, 0)) AS departs,
       departs + to_minutes(block_minutes) AS arrives,
       crew_lines, assignments
FROM schedule_lines l
JOIN schedule_cells USING (export_id, line_no)
JOIN crews USING (export_id, line_no)
