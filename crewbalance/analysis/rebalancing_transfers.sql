-- How many hours each overworked person should hand to which underused peers.
WITH queues AS (
    SELECT period, cohort, crew_id, excess > 0 AS gives,
           sum(abs(excess)) OVER (PARTITION BY cohort, excess > 0 ORDER BY abs(excess) DESC, crew_id) AS ends,
           ends - abs(excess) AS starts
    FROM primary_heads
    WHERE label_fixed = 'outlierAbove' OR excess < 0
)
SELECT g.period, cohort, g.crew_id AS giver_id, t.crew_id AS taker_id,
       (least(g.ends, t.ends) - greatest(g.starts, t.starts)) / 100 AS transfer_hours
FROM queues g JOIN queues t USING (cohort)
WHERE g.gives AND NOT t.gives AND transfer_hours > 0
