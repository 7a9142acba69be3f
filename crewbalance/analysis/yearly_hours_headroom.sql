-- Hours in the twelve months up to each crew month, and what the yearly limit leaves for the next.
SELECT crew_id, a.period, a.hundredths / 100 AS hours, sum(b.hundredths) / 100 AS twelve_month_hours,
       sum(b.hundredths) > 100000 AS over_limit,
       (100000 - sum(b.hundredths) FILTER (date_diff('month', b.period, a.period) < 11)) / 100 AS next_month_headroom
FROM monthly_totals a JOIN monthly_totals b USING (crew_id)
WHERE crew_id NOT IN ('0', '') AND date_diff('month', b.period, a.period) BETWEEN 0 AND 11
GROUP BY ALL
