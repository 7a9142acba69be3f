-- Per export and leg cell: missing and invalid values, and legs that inherit another leg's value.
WITH cells AS (
    SELECT export_id, place, starts_leg,
           unnest(['flight_date', 'flt', 'flight_type', 'reg', 'ac', 'dep', 'arr', 'std', 'sta', 'atd', 'ata',
                   'block_time', 'crew_count']) AS cell_name,
           unnest([flight_date, flt, flight_type, reg, ac, dep, arr, std, sta, atd, ata, block_time, crew_count])
               AS cell,
           unnest([day(own_date), 0, 0, 0, 0, 0, 0] || own_clocks || [own_block, 0]) AS parsed
    FROM (SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY line_no) AS place FROM schedule_cells)
), traced AS (
    SELECT *, max(place) FILTER (cell IS NOT NULL
                 AND (parsed IS NOT NULL OR cell_name NOT IN ('flight_date', 'block_time')))
                  OVER (PARTITION BY export_id, cell_name ORDER BY place) AS filled_from
    FROM cells
)
SELECT export_id, cell_name, count(*) AS line_count, count(*) FILTER (cell IS NULL) AS missing_cells,
       count(cell) FILTER (parsed IS NULL) AS invalid_cells, count(*) FILTER (filled_from IS NULL) AS unfilled_lines,
       count(*) FILTER (starts_leg AND filled_from < place) AS inheriting_legs,
       coalesce(max(place - filled_from), 0) AS longest_carry
FROM traced
GROUP BY ALL
