-- The roster rows whose labels change under the inbox's status corrections.
WITH corrections AS (
    SELECT crew_id, period, coalesce(status_code, '0') AS new_status
    FROM read_status_files
    QUALIFY row_number() OVER (PARTITION BY crew_id, period ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
), heads_after AS (
    SELECT roster_line, hours, round(hours * 100)::HUGEINT AS c, base || '.' || ac || '.' || pos || period AS peers
    FROM roster_hours LEFT JOIN corrections USING (crew_id, period)
    WHERE hours > 0 AND coalesce(new_status, status) = '0' AND pos IN ('CPT', 'FO', 'FA1', 'FA')
    QUALIFY new_status IS NULL OR row_number() OVER (PARTITION BY roster_line) = 1
), peers_after AS (
    SELECT peers, count(*) AS n, round_even(sum(c) / (100 * n) * 100, 0) / 100 AS mean,
           round_even(sqrt((n * sum(c * c) - sum(c) * sum(c)) / greatest(n * (n - 1), 1)) / 100 * 100, 0) / 100 AS sd
    FROM heads_after
    GROUP BY peers
), labels_after AS (
    SELECT DISTINCT roster_line, coalesce(mean, 0) AS new_average,
           if(hours >= new_average, 'outlierAbove', 'outlierBelow') AS side,
           if(abs(hours - new_average) > 10, side, 'distributedExponent') AS fixed,
           if(abs(hours - new_average) > 2 * coalesce(sd, 0), side, 'distributedExponent') AS sd2
    FROM heads_after LEFT JOIN peers_after USING (peers)
)
SELECT roster_line, crew_id, period, coalesce(label_fixed, '0') AS old_fixed, coalesce(fixed, '0') AS new_fixed,
       coalesce(label_sd2, '0') AS old_sd2, coalesce(sd2, '0') AS new_sd2, average AS old_average, new_average,
       new_status IS NOT NULL AS corrected
FROM roster_rows
LEFT JOIN (SELECT DISTINCT roster_line, label_fixed, label_sd2, average FROM outlier_labels) USING (roster_line)
LEFT JOIN labels_after USING (roster_line)
LEFT JOIN corrections USING (crew_id, period)
WHERE old_fixed != new_fixed OR old_sd2 != new_sd2
