-- Flights that start somewhere other than where their aircraft last landed.
WITH versions AS (
    SELECT flight_date, flt, dep, reg, arr, departs, arrives, block_minutes
    FROM flight_legs JOIN (SELECT export_id, line_no, received_at FROM flight_schedule) USING (export_id, line_no)
    WINDOW flight AS (PARTITION BY flight_date, flt, dep ORDER BY received_at DESC, export_id DESC, line_no DESC)
    QUALIFY row_number() OVER flight = 1 OR flt IS NULL
), flights AS (
    SELECT * FROM versions WHERE reg IS NOT NULL AND departs IS NOT NULL
), landings AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY reg, departs ORDER BY arrives DESC, arr DESC, flight_date DESC) = 1
)
SELECT f.flight_date, f.flt, f.dep, f.reg, l.arr AS landed_at,
       date_diff('minute', l.arrives, f.departs) AS ground_minutes,
       (SELECT avg(r.block_minutes) FROM flights r WHERE r.dep = l.arr AND r.arr = f.dep) AS missing_minutes
FROM flights f ASOF JOIN landings l ON l.reg = f.reg AND l.departs < f.departs
WHERE l.arr != f.dep AND (
    SELECT bool_or(u.dep = l.arr) AND bool_or(u.arr = f.dep) FROM versions u
    WHERE u.departs IS NULL AND u.reg = f.reg
      AND u.flight_date BETWEEN least(l.flight_date, f.flight_date) AND greatest(l.flight_date, f.flight_date)
) IS NOT TRUE
