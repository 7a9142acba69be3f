-- The usable roster lines of the inbox.
SELECT file_id, line_no, received_at, crew_id, period,
       cell[2] AS crew_name, cell[3] AS base, cell[4] AS ac, cell[5] AS pos, extras
FROM inbox_listings
WHERE feed = 'roster'
