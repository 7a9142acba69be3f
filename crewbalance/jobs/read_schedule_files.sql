-- The usable schedule lines of the inbox.
SELECT file_id, line_no, received_at, cell[1] AS flight_date, cell[2] AS flt, cell[3] AS flight_type, cell[4] AS reg,
       cell[5] AS ac, cell[6] AS dep, cell[7] AS arr, cell[8] AS std, cell[9] AS sta, cell[10] AS atd, cell[11] AS ata,
       cell[12] AS block_time, cell[13] AS crew_count, cell[14] AS crew, extras
FROM inbox_cells
WHERE feed = 'schedule' AND accepted AND kind = 'good'
