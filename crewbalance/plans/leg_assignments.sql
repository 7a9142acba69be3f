-- One row per leg and identified crew member.
SELECT crew_id, period, legs.*
FROM (SELECT DISTINCT export_id, leg_line, crew_id, period FROM schedule_lines WHERE crew_id NOT IN ('0', '')) aboard
JOIN flight_legs legs ON legs.export_id = aboard.export_id AND legs.line_no = aboard.leg_line
