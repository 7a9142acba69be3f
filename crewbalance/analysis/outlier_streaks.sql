-- People who stay above, or stay below, their peers for several months running.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY crew_id, label_fixed ORDER BY period) AS place
    FROM primary_heads
    WHERE flagged
)
SELECT crew_id, min(period) AS first_period, max(period) AS last_period, label_fixed, count(*) AS months,
       sum(excess) / 100 AS excess_hours, max(period) = (SELECT max(period) FROM primary_heads) AS ongoing
FROM numbered
GROUP BY crew_id, label_fixed, year(period) * 12 + month(period) - place
HAVING count(*) >= 3
