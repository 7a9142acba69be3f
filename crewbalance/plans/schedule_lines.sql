-- Schedule lines with blanks filled from above, and the crew token read.
WITH filled AS (
    SELECT export_id, line_no, received_at, crew,
           last_value(own_date IGNORE NULLS) OVER above AS flight_date,
           last_value(own_block IGNORE NULLS) OVER above AS block_minutes,
           last_value(COLUMNS('^(flt|flight_type|reg|ac|dep|arr|std|sta|atd|ata|crew_count)$') IGNORE NULLS) OVER above,
           max(line_no) FILTER (starts_leg) OVER above AS leg_line
    FROM schedule_cells
    WINDOW above AS (PARTITION BY export_id ORDER BY line_no)
)
SELECT *,
       date_trunc('month', flight_date)::DATE AS period,
       coalesce((block_minutes * 100 + 3) // 6, 0)::BIGINT AS thousandths,
       CASE WHEN crew LIKE '%CPT%' THEN 'CPT' WHEN crew LIKE '%FO%' THEN 'FO'
            WHEN crew LIKE '%FA1%' THEN 'FA1' WHEN crew LIKE '%FA%' THEN 'FA' ELSE '0' END AS crew_rank,
       regexp_replace(CASE WHEN regexp_matches(crew, 'CPT|FA1') THEN substring(crew, 8, 7)
                           WHEN regexp_matches(crew, 'FO|FA') THEN substring(crew, 7, 7) ELSE '0' END,
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS crew_id
FROM filled
