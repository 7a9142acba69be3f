-- The usable roster and status lines of the inbox, with their crew month read.
WITH keyed AS (
    SELECT *, [regexp_replace(part, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
               FOR part IN if(feed = 'roster', [cell[1], cell[6], cell[7]], cell[1:3])] AS parts
    FROM inbox_cells
    WHERE feed != 'schedule' AND accepted AND kind = 'good'
)
SELECT *, nullif(parts[1], '') AS crew_id,
       CASE WHEN regexp_full_match(parts[2], '0?[1-9]|1[0-2]') AND regexp_full_match(parts[3], '\d{4}')
                 AND parts[3] BETWEEN '1678' AND '2261'
            THEN make_date(parts[3]::INT, parts[2]::INT, 1) END AS period
FROM keyed
