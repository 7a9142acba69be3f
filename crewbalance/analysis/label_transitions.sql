-- How people move between above, within and below from one month to the next.
SELECT a.period, a.crew_type, a.label_fixed AS from_label, coalesce(b.label_fixed, '0') AS to_label, count(*) AS heads,
       count(*) / sum(count(*)) OVER (PARTITION BY a.period, a.crew_type, a.label_fixed) AS share,
       avg(b.c - a.c) / 100 AS mean_change
FROM primary_heads a
LEFT JOIN primary_heads b ON b.crew_id = a.crew_id AND b.period = a.period + INTERVAL 1 MONTH
WHERE a.period < (SELECT max(period) FROM primary_heads)
GROUP BY 1, 2, 3, 4
