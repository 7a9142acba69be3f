-- For each pair of the four rules, whom both, one or neither flags, and Cohen's kappa.
WITH flags AS (
    SELECT period, crew_type, head, unnest(['fixed', 'sd1', 'sd2', 'sd3']) AS rule_name,
           unnest([label_fixed, label_sd1, label_sd2, label_sd3]) != 'distributedExponent' AS flag
    FROM (SELECT *, row_number() OVER (ORDER BY roster_line) AS head FROM outlier_labels)
), counts AS (
    SELECT a.period, a.crew_type, a.rule_name AS rule_a, b.rule_name AS rule_b,
           count(*) FILTER (a.flag AND b.flag) AS both_flag, count(*) FILTER (a.flag AND NOT b.flag) AS only_a,
           count(*) FILTER (b.flag AND NOT a.flag) AS only_b, count(*) FILTER (NOT a.flag AND NOT b.flag) AS neither
    FROM flags a JOIN flags b ON a.head = b.head AND a.rule_name < b.rule_name
    GROUP BY ALL
)
SELECT *, 2 * (both_flag * neither - only_a * only_b)
          / nullif((both_flag + only_a) * (only_a + neither) + (both_flag + only_b) * (only_b + neither), 0) AS kappa
FROM counts
