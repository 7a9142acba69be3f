-- Hours per crew month, in hundredths.
SELECT crew_id, period, round_even(sum(thousandths) / 1000 * 100, 0)::BIGINT AS hundredths,
       count(*) AS line_count, max(received_at) AS last_received
FROM schedule_lines
WHERE period IS NOT NULL
GROUP BY ALL
