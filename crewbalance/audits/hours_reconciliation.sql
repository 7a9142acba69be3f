-- Account for every flown hour of a month: judged in a peer group, or lost on the way, and where.
WITH rostered AS (
    SELECT crew_id, period, sum(round(hours * 100)) FILTER (eligible) AS shown, true AS found
    FROM roster_hours GROUP BY ALL
), judged AS (
    SELECT crew_id, period, bool_or(is_primary) AS has_primary FROM outlier_labels GROUP BY ALL
)
SELECT period,
       CASE WHEN crew_id IN ('0', '') THEN 'no_id' WHEN found IS NULL THEN 'unrostered'
            WHEN shown IS NULL THEN 'excluded'
            WHEN has_primary IS NULL THEN 'unknown_position' WHEN has_primary THEN 'judged'
            ELSE 'no_cohort' END AS bucket,
       count(*) AS crew_months, sum(hundredths) / 100 AS hours,
       sum(hundredths) / nullif(sum(sum(hundredths)) OVER (PARTITION BY period), 0) AS share,
       coalesce(sum(shown), 0) / 100 AS view_hours
FROM monthly_totals LEFT JOIN rostered USING (crew_id, period) LEFT JOIN judged USING (crew_id, period)
GROUP BY period, bucket
