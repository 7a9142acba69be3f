-- Per arriving file, the verdict on its header and its good, bad and blank lines.
SELECT file_id, feed, accepted, absent_headers, header_cells,
       count(*) FILTER (kind = 'good') AS good_lines, count(*) FILTER (kind = 'bad') AS bad_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines, min(line_no) FILTER (kind = 'bad') AS first_bad_line
FROM inbox_cells
GROUP BY ALL
