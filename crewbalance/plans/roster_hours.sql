-- The roster with each row's hours, status and peer group, before anything is masked.
SELECT roster_line, r.crew_id, r.period, base, ac, pos,
       m.crew_id IS NOT NULL AS flew,
       coalesce(hundredths, 0) / 100 AS hours,
       s.crew_id IS NOT NULL AS listed,
       coalesce(s.status, '0') AS status,
       hours > 0 AND coalesce(s.status, '0') = '0' AS eligible,
       if(eligible, base || '.' || ac || '.' || pos || '.' || month(r.period) || '.' || year(r.period), '0') AS cohort
FROM roster_rows r
LEFT JOIN monthly_totals m ON m.crew_id = r.crew_id AND m.period = r.period
LEFT JOIN status_rows s ON s.crew_id = r.crew_id AND s.period = r.period
