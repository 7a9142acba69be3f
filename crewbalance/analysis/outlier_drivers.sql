-- Split each outlier's gap into flying more or fewer legs than peers, and longer or shorter ones.
SELECT crew_id, period, cohort, label_fixed, hours, line_count AS legs, hours / line_count AS leg_hours,
       avg(line_count) OVER peers AS peer_legs, sum(c) OVER peers / 100 / sum(line_count) OVER peers AS peer_leg_hours,
       (legs - peer_legs) * peer_leg_hours AS count_effect, legs * (leg_hours - peer_leg_hours) AS length_effect
FROM primary_heads JOIN monthly_totals USING (crew_id, period)
WINDOW peers AS (PARTITION BY cohort)
QUALIFY flagged
