-- Crew listed on legs that overlap in time, and the minutes credited to them twice.
WITH ordered AS (
    SELECT *, max(arrives) OVER (PARTITION BY crew_id ORDER BY departs, export_id, line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM leg_assignments
    WHERE arrives > departs
)
SELECT crew_id, period, count(*) AS assignments, count(*) FILTER (departs < busy_until) AS overlapping,
       sum(date_diff('minute', departs, least(busy_until, arrives))) FILTER (departs < busy_until)::BIGINT
           AS overlap_minutes,
       min(departs) FILTER (departs < busy_until) AS first_overlap
FROM ordered
GROUP BY crew_id, period
HAVING overlapping > 0
