-- The three-sigma test against peers only, so that an extreme value cannot hide in a small group.
WITH others AS (
    SELECT h.crew_id, h.period, h.cohort, h.hours, h.label_sd3, count(p.c) AS peers, avg(p.c) / 100 AS peer_mean,
           stddev_samp(p.c) / 100 AS peer_sd, sum(h.c - p.c) AS d,
           count(p.c) * sum(p.c * p.c) - sum(p.c) * sum(p.c) AS scatter
    FROM primary_heads h LEFT JOIN primary_heads p ON p.cohort = h.cohort AND p.crew_id != h.crew_id
    GROUP BY ALL
)
SELECT crew_id, period, cohort, hours, peers, peer_mean, peer_sd,
       CASE WHEN peers < 2 THEN '0' WHEN d * d * (peers - 1) <= 9 * peers * scatter THEN 'distributedExponent'
            WHEN d > 0 THEN 'outlierAbove' ELSE 'outlierBelow' END AS label,
       label LIKE 'outlier%' AND label_sd3 = 'distributedExponent' AS newly_flagged
FROM others
