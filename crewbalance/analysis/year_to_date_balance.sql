-- Each person's running surplus or deficit over the year; rank 1 is owed the most work.
WITH running AS (
    SELECT crew_id, period, cohort, hours, count(*) OVER so_far AS ytd_months, sum(c) OVER so_far / 100 AS ytd_hours,
           sum(excess) OVER so_far / 100 AS ytd_excess, count(*) FILTER (flagged) OVER so_far AS ytd_outlier_months
    FROM primary_heads
    WINDOW so_far AS (PARTITION BY crew_id, year(period) ORDER BY period)
)
SELECT *, rank() OVER (PARTITION BY cohort ORDER BY ytd_excess) AS cohort_rank FROM running
