-- Each schedule line on its own: missing cells as null, and dates, clocks and block times parsed.
WITH cells AS (
    SELECT export_id, line_no, received_at,
           CASE WHEN COLUMNS(* EXCLUDE (export_id, line_no, received_at)) NOT IN (FROM missing_tokens)
                THEN COLUMNS(* EXCLUDE (export_id, line_no, received_at)) END
    FROM flight_schedule
)
SELECT *,
       CASE WHEN regexp_full_match(flight_date, '\d{1,2}/\d{1,2}/\d{4}') AND right(flight_date, 4) BETWEEN '1678'
           AND '2261'
            THEN try_strptime(flight_date, '%d/%m/%Y')::DATE END AS own_date,
       CASE WHEN regexp_full_match(block_time, '\d{1,2}:[0-5]\d')
            THEN split_part(block_time, ':', 1)::INT * 60 + right(block_time, 2)::INT END AS own_block,
       [CASE WHEN regexp_full_match(clock, '([01]?\d|2[0-3]):[0-5]\d')
             THEN split_part(clock, ':', 1)::INT * 60 + right(clock, 2)::INT END
        FOR clock IN [std, sta, atd, ata]] AS own_clocks,
       coalesce(flight_date, flt, flight_type, reg, ac, dep, arr, std, sta, atd, ata, block_time, crew_count)
           IS NOT NULL AS starts_leg
FROM cells
