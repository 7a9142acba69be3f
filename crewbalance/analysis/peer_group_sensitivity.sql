-- How the fixed rule's labels change when peers are compared across bases, fleets or positions.
WITH regrouped AS (
    SELECT *, unnest(['ac_pos', 'base_pos', 'pos', 'crew_type']) AS peer_group,
           unnest([[ac, pos], [base, pos], [pos], [crew_type]]) AS members
    FROM primary_heads
), judged AS (
    SELECT *, hours - round_even(sum(c) OVER peers / (100 * count(*) OVER peers) * 100, 0) / 100 AS gap,
           CASE WHEN gap > 10 THEN 'outlierAbove' WHEN gap < -10 THEN 'outlierBelow'
                ELSE 'distributedExponent' END AS label
    FROM regrouped
    WINDOW peers AS (PARTITION BY peer_group, period, members)
)
SELECT peer_group, period, crew_type, count(DISTINCT members) AS group_count, count(*) AS heads,
       count(*) FILTER (label = 'outlierAbove') AS above, count(*) FILTER (label = 'outlierBelow') AS below,
       count(*) FILTER (label != label_fixed) AS changed
FROM judged
GROUP BY ALL
