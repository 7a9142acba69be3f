-- Outliers per month and crew type under every threshold of the `outlier_rules` table.
WITH judged AS (
    SELECT rule_id, rule_name, period, h.crew_type, hours - average AS gap,
           if(rule_kind = 'hours', amount, amount * sd) AS threshold
    FROM outlier_labels h JOIN outlier_rules r ON coalesce(r.crew_type, h.crew_type) = h.crew_type
    WHERE rule_kind IN ('hours', 'sigma') AND isfinite(amount) AND amount >= 0
)
SELECT rule_id, rule_name, period, crew_type, count(*) AS heads, count(*) FILTER (gap > threshold) AS above,
       count(*) FILTER (-gap > threshold) AS below, heads - above - below AS inside,
       (above + below) / heads AS outlier_share
FROM judged
GROUP BY rule_id, rule_name, period, crew_type
