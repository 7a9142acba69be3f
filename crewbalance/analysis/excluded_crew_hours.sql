-- The flying of instructors and structural crew, and what line crew would absorb without them.
WITH flyers AS (
    FROM roster_hours
    WHERE hours > 0
    WINDOW person AS (PARTITION BY crew_id, period)
    QUALIFY NOT bool_or(eligible) OVER person AND row_number() OVER (person ORDER BY roster_line) = 1
), left_out AS (
    SELECT period, base, ac, pos, count(*) AS excluded_people, sum(round(hours * 100)) / 100 AS excluded_hours
    FROM flyers
    WHERE base || ac || pos IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT period, base, ac, pos, count(*) AS n, sum(c) / 100 AS flown FROM primary_heads GROUP BY ALL
)
SELECT left_out.*, coalesce(n, 0) AS heads, coalesce(flown, 0) AS head_hours,
       excluded_hours / (excluded_hours + head_hours) AS excluded_share, excluded_hours / n AS extra_per_head
FROM left_out LEFT JOIN judged USING (period, base, ac, pos)
