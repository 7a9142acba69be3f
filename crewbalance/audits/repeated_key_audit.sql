-- Crew months that the roster or the status list repeats, and the heads and hours this adds.
WITH listings AS (
    SELECT crew_id, period,
           count(*) FILTER (listing = 'roster') AS roster_rows, count(*) FILTER (listing = 'status') AS status_rows,
           count(DISTINCT [base, ac, pos]) FILTER (listing = 'roster') AS roster_variants,
           count(DISTINCT status) FILTER (listing = 'status') AS status_variants
    FROM listed_rows
    WHERE crew_id IS NOT NULL AND period IS NOT NULL
    GROUP BY ALL
)
SELECT listings.*, coalesce(n, 0) AS heads, coalesce(round(hours * 100) * (n - 1) / 100, 0) AS extra_hours,
       coalesce(kinds = 2, false) AS half_excluded
FROM listings
LEFT JOIN (SELECT crew_id, period, hours, count(*) AS n FROM outlier_labels GROUP BY ALL) USING (crew_id, period)
LEFT JOIN (SELECT crew_id, period, count(DISTINCT eligible) AS kinds FROM roster_hours GROUP BY ALL)
    USING (crew_id, period)
WHERE roster_rows > 1 OR status_rows > 1
