-- The hours that people lose because their id is read from fixed columns of the token.
WITH fields AS (
    SELECT *, regexp_split_to_array(ltrim(crew, ' ' || chr(9)), '[ \t]+') AS field FROM schedule_lines
    WHERE period IS NOT NULL
), lost AS (
    SELECT field[3] AS written_id, period, crew_id AS read_as,
           CASE WHEN field[2] != upper(field[2]) THEN 'lower_case_rank'
                WHEN length(field[2]) = 2 AND regexp_matches(crew, 'CPT|FA1') THEN 'rank_in_text'
                WHEN length(regexp_extract(crew, '^\s*\S+\s+\S+\s+')) != 4 + length(field[2]) THEN 'shifted'
                ELSE 'short_id' END AS cause,
           count(*) AS line_count, sum(thousandths) / 1000 AS hours
    FROM fields
    WHERE regexp_full_match(field[1], '\d+') AND upper(field[2]) IN ('CPT', 'FO', 'FA1', 'FA')
      AND regexp_full_match(field[3], '[0-9A-Za-z]{1,7}') AND field[3] != crew_id
    GROUP BY ALL
)
SELECT written_id AS crew_id, * EXCLUDE (written_id),
       EXISTS (FROM roster_rows r WHERE r.crew_id = lost.written_id AND r.period = lost.period) AS rostered
FROM lost
