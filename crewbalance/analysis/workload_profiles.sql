-- Each person's legs, flying days, night and weekend flying, beside their cohort's night share.
WITH minutes AS (
    SELECT export_id, line_no, count(*) FILTER (hour(t) NOT BETWEEN 6 AND 21) AS night,
           count(*) FILTER (isodow(t) > 5) AS weekend
    FROM (SELECT export_id, line_no, unnest(range(departs, arrives, INTERVAL 1 MINUTE)) AS t FROM flight_legs)
    GROUP BY ALL
), profiles AS (
    SELECT crew_id, period, cohort, hours, count(arrives) AS legs, count(DISTINCT flight_date) AS flying_days,
           coalesce(sum(block_minutes), 0)::BIGINT AS block_minutes, coalesce(sum(night), 0)::BIGINT AS night_minutes,
           coalesce(sum(weekend), 0)::BIGINT AS weekend_minutes
    FROM primary_heads
    LEFT JOIN (FROM leg_assignments WHERE arrives IS NOT NULL) USING (crew_id, period)
    LEFT JOIN minutes USING (export_id, line_no)
    GROUP BY ALL
)
SELECT *, night_minutes / nullif(block_minutes, 0) AS night_share,
       sum(night_minutes) OVER peers / nullif(sum(block_minutes) OVER peers, 0) AS cohort_night_share
FROM profiles
WINDOW peers AS (PARTITION BY cohort)
