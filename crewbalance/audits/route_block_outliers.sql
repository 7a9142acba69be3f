-- Legs whose own block time is abnormal for their route and aircraft, and the crew hours at stake.
WITH legs AS (
    SELECT *, count(*) OVER route AS route_legs, avg(block_minutes) OVER route AS route_mean,
           stddev_samp(block_minutes) OVER route AS route_sd,
           sum(block_minutes) OVER route AS s, sum(block_minutes * block_minutes) OVER route AS q
    FROM flight_legs
    WHERE block_own AND dep || arr || ac IS NOT NULL
    WINDOW route AS (PARTITION BY dep, arr, ac)
)
SELECT export_id, line_no, dep, arr, ac, block_minutes, route_legs, route_mean, route_sd,
       (block_minutes - route_mean) * assignments / 60 AS excess_crew_hours
FROM (SELECT *, block_minutes * route_legs - s AS d FROM legs)
WHERE d * d * (route_legs - 1) > 9 * route_legs * (route_legs * q - s * s)
