-- Monthly hours in which a resent flight replaces its earlier version and repeats count once.
SELECT crew_id, period, round_even(sum(thousandths) / 1000 * 100, 0) / 100 AS reported_hours,
       round_even(sum(if(kept, thousandths, 0)) / 1000 * 100, 0) / 100 AS corrected_hours,
       count(*) FILTER (NOT kept) AS dropped_lines
FROM current_lines
GROUP BY ALL
