-- The usable status lines of the inbox.
SELECT file_id, line_no, received_at, crew_id, period, cell[4] AS status_code,
       crew_id IS NOT NULL AND period IS NOT NULL AND coalesce(cell[4], '0') != '0' AS excludes
FROM inbox_listings
WHERE feed = 'status'
