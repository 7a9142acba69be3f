-- Size, mean and sample standard deviation of the monthly hours of every peer group.
SELECT cohort, period, count(*) AS members, sum(c) / 100 AS total_hours, min(hours) AS min_hours,
       max(hours) AS max_hours,
       round_even(sum(c) / (100 * members) * 100, 0) / 100 AS average,
       round_even(sqrt((members * sum(c * c) - sum(c) * sum(c)) / greatest(members * (members - 1), 1)) / 100 * 100, 0)
           / 100 AS sd
FROM (SELECT *, round(hours * 100)::HUGEINT AS c FROM roster_hours)
WHERE cohort != '0'
GROUP BY cohort, period
