-- The most overworked and the most underused people per month, base and crew type.
SELECT period, base, crew_type, label_fixed,
       row_number() OVER (PARTITION BY period, base, crew_type, label_fixed ORDER BY abs(excess) DESC, crew_id)::INT
           AS place,
       crew_id, crew_name, cohort, hours, average, abs(excess) / 100 AS gap
FROM primary_heads JOIN (SELECT roster_line, crew_name FROM roster_rows) USING (roster_line)
WHERE flagged
QUALIFY place <= 10
