-- The rows of the roster and of the status list, with missing cells as null and their crew month read.
WITH stacked AS (
    SELECT 'roster' AS listing, * FROM crew_roster
    UNION ALL BY NAME
    SELECT 'status' AS listing, * FROM crew_status
), cells AS (
    SELECT roster_line,
           CASE WHEN COLUMNS(* EXCLUDE (roster_line)) NOT IN (FROM missing_tokens)
                THEN COLUMNS(* EXCLUDE (roster_line)) END,
           regexp_replace(COLUMNS('^(month_no|year_no)$'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS "bare_\1"
    FROM stacked
)
SELECT listing, roster_line, crew_name, pos, remark,
       replace(base, ' ', '') AS base,
       replace(ac, ' ', '') AS ac,
       coalesce(status_code, '0') AS status,
       nullif(regexp_replace(crew_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS crew_id,
       CASE WHEN regexp_full_match(bare_month_no, '0?[1-9]|1[0-2]') AND regexp_full_match(bare_year_no, '\d{4}')
                 AND bare_year_no BETWEEN '1678' AND '2261'
            THEN make_date(bare_year_no::INT, bare_month_no::INT, 1) END AS period
FROM cells
