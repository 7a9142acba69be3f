-- Each peer group's outlier share, beside last month's, last year's and a three-month window's.
WITH shares AS (
    SELECT base, ac, pos, period, count(*) AS heads, count(*) FILTER (label_fixed != 'distributedExponent') AS outliers,
           avg(hours) AS mean_hours, outliers / heads AS share
    FROM outlier_labels
    WHERE cohort IS NOT NULL
    GROUP BY base, ac, pos, period
)
SELECT a.*, max(b.share) FILTER (date_diff('month', b.period, a.period) = 1) AS previous_share,
       max(b.share) FILTER (date_diff('month', b.period, a.period) = 12) AS year_ago_share,
       sum(b.outliers) FILTER (date_diff('month', b.period, a.period) BETWEEN 0 AND 2)
           / sum(b.heads) FILTER (date_diff('month', b.period, a.period) BETWEEN 0 AND 2) AS three_month_share
FROM shares a JOIN shares b USING (base, ac, pos)
GROUP BY ALL
