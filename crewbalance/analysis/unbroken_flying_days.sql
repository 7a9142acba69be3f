-- Stretches of a week or more in which someone flew every single day.
SELECT crew_id, min(flight_date) AS first_date, max(flight_date) AS last_date, count(DISTINCT flight_date) AS days,
       sum(thousandths) / 1000 AS hours
FROM (SELECT *, flight_date - dense_rank() OVER (PARTITION BY crew_id ORDER BY flight_date)::INT AS stretch
      FROM schedule_lines WHERE period IS NOT NULL AND crew_id NOT IN ('0', ''))
GROUP BY crew_id, stretch
HAVING count(DISTINCT flight_date) >= 7
