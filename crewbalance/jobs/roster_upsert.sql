-- The roster with one row per crew month, after the inbox's roster files are merged in.
WITH stored_rows AS (
    SELECT crew_id, period, [crew_name, base, ac, pos] AS earlier
    FROM roster_rows
    QUALIFY row_number() OVER (PARTITION BY crew_id, period ORDER BY roster_line DESC) = 1
), arrived AS (
    SELECT crew_id, period, [crew_name, replace(base, ' ', ''), replace(ac, ' ', ''), pos] AS later
    FROM read_roster_files
    QUALIFY row_number() OVER (PARTITION BY crew_id, period ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT crew_id, period, kept[1] AS crew_name, kept[2] AS base, kept[3] AS ac, kept[4] AS pos,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN kept IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT *, coalesce(later, earlier) AS kept FROM stored_rows FULL JOIN arrived USING (crew_id, period))
WHERE crew_id IS NOT NULL AND period IS NOT NULL
