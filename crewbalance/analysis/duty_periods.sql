-- Each person's duties, with their legs, their block time and the rest before them.
WITH ordered AS (
    SELECT *, departs >= INTERVAL 480 MINUTES + max(arrives) OVER (
                  PARTITION BY crew_id ORDER BY departs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM leg_assignments
    WHERE arrives IS NOT NULL
), duties AS (
    SELECT crew_id, min(departs) AS duty_start, max(arrives) AS duty_end, count(*) AS legs,
           sum(block_minutes)::BIGINT AS block_minutes
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY crew_id ORDER BY departs) AS duty FROM ordered)
    GROUP BY crew_id, duty
)
SELECT *, date_diff('minute', lag(duty_end) OVER (PARTITION BY crew_id ORDER BY duty_start), duty_start) AS rest_minutes
FROM duties
