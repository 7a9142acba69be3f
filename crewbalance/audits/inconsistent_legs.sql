-- One row per leg and finding: what the leg shows, and what its other cells lead one to expect.
WITH legs AS (
    SELECT l.*, (own_clocks[4] - own_clocks[3] + 1440) % 1440 AS by_clocks,
           CASE WHEN regexp_full_match(crew_count, '\d{1,3}') THEN crew_count::BIGINT END AS stated,
           EXISTS (FROM schedule_lines s
                 WHERE s.export_id = l.export_id AND s.leg_line = l.line_no AND crew_rank = 'CPT')
               AS has_captain
    FROM flight_legs l JOIN schedule_cells USING (export_id, line_no)
)
SELECT export_id, line_no, 'inherited_block' AS finding, flight_date, flt, block_minutes AS observed, NULL AS expected
FROM legs WHERE NOT block_own AND block_minutes IS NOT NULL
UNION ALL
SELECT export_id, line_no, 'block_vs_clocks', flight_date, flt, block_minutes, by_clocks
FROM legs WHERE block_own AND block_minutes != by_clocks
UNION ALL
SELECT export_id, line_no, 'crew_count', flight_date, flt, crew_lines, stated FROM legs WHERE crew_lines != stated
UNION ALL
SELECT export_id, line_no, 'no_captain', flight_date, flt, 0, 1 FROM legs WHERE crew_lines > 0 AND NOT has_captain
