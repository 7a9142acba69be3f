-- People who flew in another rank or aircraft type than rostered, and may have the wrong peers.
WITH flown AS (
    SELECT crew_id, period, pos, h.ac, crew_rank, thousandths, replace(l.ac, ' ', '') != h.ac AS other_fleet,
           count(*) OVER (PARTITION BY crew_id, period, crew_rank) AS of_rank
    FROM primary_heads h JOIN schedule_lines l USING (crew_id, period)
)
SELECT crew_id, period, pos, ac, count(*) AS line_count, count(*) FILTER (crew_rank != pos) AS rank_lines,
       count(*) FILTER (other_fleet) AS fleet_lines,
       coalesce(sum(thousandths) FILTER (other_fleet), 0) / 1000 AS fleet_hours,
       first(crew_rank ORDER BY of_rank DESC, crew_rank) AS usual_rank
FROM flown
GROUP BY crew_id, period, pos, ac
HAVING rank_lines + fleet_lines > 0
