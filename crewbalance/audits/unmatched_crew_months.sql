-- Flyers and status entries that have no roster row, with two hints at the cause.
WITH rostered AS (
    SELECT DISTINCT crew_id, period FROM roster_rows WHERE crew_id IS NOT NULL AND period IS NOT NULL
), mentioned AS (
    SELECT crew_id, period, coalesce(hundredths, 0) / 100 AS hours, coalesce(listings, 0) AS status_rows
    FROM (FROM monthly_totals
          WHERE crew_id NOT IN ('0', '') OR (crew_id, period) IN (SELECT crew_id, period FROM status_rows))
    FULL JOIN (SELECT crew_id, period, count(*) AS listings FROM status_rows GROUP BY ALL) USING (crew_id, period)
)
SELECT m.*, crew_id IN (SELECT crew_id FROM rostered) AS known_id,
       (SELECT min(r.crew_id) FROM rostered r
        WHERE r.period = m.period AND ltrim(r.crew_id, '0') = ltrim(m.crew_id, '0')) AS likely_id
FROM mentioned m ANTI JOIN rostered USING (crew_id, period)
WHERE crew_id IS NOT NULL AND period IS NOT NULL
