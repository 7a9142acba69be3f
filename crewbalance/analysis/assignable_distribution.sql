-- Rostered people per month, base, aircraft type and position, and why the rest don't count.
WITH classed AS (
    SELECT period, coalesce(r.base, '0') AS base, coalesce(r.ac, '0') AS ac, coalesce(r.pos, '0') AS pos, crew_id,
           CASE WHEN bool_or(eligible AND r.pos IN ('CPT', 'FO', 'FA1', 'FA')) THEN 'assignable'
                WHEN bool_or(eligible) THEN 'unknown' WHEN bool_or(status != '0') THEN 'status' ELSE 'idle' END AS kind
    FROM roster_hours r
    WHERE crew_id IS NOT NULL AND period IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
), counts AS (
    SELECT period, base, ac, pos, count(*) AS rostered, count(*) FILTER (kind = 'assignable') AS assignable,
           count(*) FILTER (kind = 'unknown') AS unknown_position, count(*) FILTER (kind = 'status') AS with_status,
           count(*) FILTER (kind = 'idle') AS idle
    FROM classed
    GROUP BY ALL
)
SELECT *, assignable / rostered AS assignable_share,
       assignable / nullif(sum(assignable) OVER (PARTITION BY period, ac, pos), 0) AS base_share
FROM counts
