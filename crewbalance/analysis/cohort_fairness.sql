-- How evenly hours are shared in each peer group.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY c DESC) <= ceil(count(*) OVER (PARTITION BY cohort) / 10)
               AS is_top
    FROM primary_heads
), differences AS (
    SELECT cohort, sum(abs(a.c - b.c)) AS apart FROM primary_heads a JOIN primary_heads b USING (cohort) GROUP BY ALL
)
SELECT cohort, period, count(*) AS heads, quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.75) AS q3, (max(c) - min(c)) / 100 AS range_hours,
       max(apart) / (2 * heads * sum(c)) AS gini,
       sum(c) FILTER (is_top) / sum(c) AS top_tenth_share
FROM ranked JOIN differences USING (cohort)
GROUP BY cohort, period
