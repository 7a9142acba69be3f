-- Per base, aircraft type and position, the least threshold that flags at most a target percentage.
WITH gaps AS (
    SELECT base, ac, pos, abs(excess) / 100 AS gap, count(*) OVER peers AS heads,
           count(*) FILTER (flagged) OVER peers AS flagged_at_ten,
           rank() OVER (peers ORDER BY abs(excess) DESC) - 1 AS exceeding
    FROM primary_heads
    WINDOW peers AS (PARTITION BY base, ac, pos)
)
SELECT base, ac, pos, target_percent, heads, min(gap) AS threshold_hours, arg_min(exceeding, gap) AS flagged,
       flagged_at_ten
FROM (SELECT *, unnest([20, 5, 1]) AS target_percent FROM gaps)
WHERE exceeding * 100 <= target_percent * heads
GROUP BY ALL
