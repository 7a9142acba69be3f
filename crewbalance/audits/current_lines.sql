-- The dated schedule lines, and whether each is kept once resends and repeats are resolved.
SELECT *, flt IS NULL OR dep IS NULL
          OR (export_id = first_value(export_id)
                OVER (PARTITION BY flight_date, flt, dep ORDER BY received_at DESC, export_id DESC)
              AND line_no = max(line_no) OVER (PARTITION BY flight_date, flt, dep, export_id, crew_id)) AS kept
FROM schedule_lines
WHERE period IS NOT NULL
