-- Condense the monthly lists into spells of one base, aircraft type, position and status.
WITH rostered AS (
    SELECT crew_id, period, base, ac, pos,
           EXISTS (FROM status_rows s WHERE s.crew_id = r.crew_id AND s.period = r.period AND status != '0') AS excluded
    FROM roster_rows r
    WHERE crew_id IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crew_id, period ORDER BY roster_line DESC) = 1
), spells AS (
    SELECT crew_id, min(period) AS first_period, max(period) AS last_period, count(*) AS months, base, ac, pos, excluded
    FROM (SELECT *, year(period) * 12 + month(period)
                    - row_number() OVER (PARTITION BY crew_id, base, ac, pos, excluded ORDER BY period) AS run
          FROM rostered)
    GROUP BY crew_id, base, ac, pos, excluded, run
)
SELECT *, CASE WHEN row_number() OVER career = 1 THEN 'first'
               WHEN date_diff('month', lag(last_period) OVER career, first_period) > 1 THEN 'return'
               WHEN pos IS DISTINCT FROM lag(pos) OVER career THEN 'pos'
               WHEN ac IS DISTINCT FROM lag(ac) OVER career THEN 'ac'
               WHEN base IS DISTINCT FROM lag(base) OVER career THEN 'base' ELSE 'excluded' END AS reason
FROM spells
WINDOW career AS (PARTITION BY crew_id ORDER BY first_period)
