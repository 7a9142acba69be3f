-- Each inbox line with its cells, its file's header and the verdicts on both.
WITH contents AS (
    SELECT *, regexp_replace(regexp_replace(raw_line, '^\x{FEFF}', ''), '\r$', '') AS content FROM inbox_lines
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(content || ';', '(("([^"]|"")*"|[^;"][^;]*|);)+') THEN
               [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(content || ';', '("(?:[^"]|"")*"|[^;"][^;]*|);', 1)] END AS cells,
           min(line_no) FILTER (content != '') OVER (PARTITION BY file_id, feed) AS header_line,
           CASE feed WHEN 'schedule' THEN ['DATE', 'FLT', 'TYPE', 'REG', 'AC', 'DEP', 'ARR', 'STD', 'STA', 'ATD', 'ATA',
                                           'BLOCK', 'Crew #', 'Crew']
                     WHEN 'roster' THEN ['ID', 'NAME', 'BASE', 'AC', 'POS', 'MONTH', 'YEAR']
                     WHEN 'status' THEN ['ID', 'MONTH', 'YEAR', 'STATUS'] END AS required
    FROM contents
), headed AS (
    SELECT l.*, coalesce(h.cells, []) AS header, (SELECT list(token) FROM missing_tokens) AS missing
    FROM split l LEFT JOIN split h ON (h.file_id, h.feed) = (l.file_id, l.feed) AND h.line_no = l.header_line
), placed AS (
    SELECT *, [list_position(header, name) FOR name IN required] AS places,
           [if(list_contains(missing, cell), NULL, cell) FOR cell IN cells] AS given,
           [name FOR name IN required IF NOT list_contains(header, name)] AS absent
    FROM headed
)
SELECT file_id, line_no, feed, received_at, len(header) AS header_cells,
       coalesce(array_to_string(absent, ','), '') AS absent_headers,
       coalesce(len(absent) = 0, false) AS accepted,
       CASE WHEN content = '' THEN 'blank' WHEN line_no = header_line THEN 'header'
            WHEN len(cells) <= len(header) THEN 'good' ELSE 'bad' END AS kind,
       [given[place] FOR place IN places] AS cell,
       nullif(array_to_string([header[i] || '=' || given[i] FOR i IN range(1, len(given) + 1)
                               IF given[i] IS NOT NULL AND NOT list_contains(places, i)], '|'), '') AS extras
FROM placed
