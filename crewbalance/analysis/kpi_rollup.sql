-- Outlier figures by year, base, aircraft type and crew type, with every subtotal.
SELECT grouping(h.year_no, h.base, h.ac, h.crew_type)::INT AS rolled_up, coalesce(h.year_no, 'ALL') AS year_no,
       coalesce(h.base, 'ALL') AS base, coalesce(h.ac, 'ALL') AS ac, coalesce(h.crew_type, 'ALL') AS crew_type,
       count(*) AS heads, count(DISTINCT crew_id) AS people, sum(round(hours * 100)) / 100 AS hours,
       count(*) FILTER (label_fixed = 'outlierAbove') AS above, count(*) FILTER (label_fixed = 'outlierBelow') AS below,
       count(DISTINCT crew_id) FILTER (label_fixed != 'distributedExponent') AS people_flagged,
       (above + below) / heads AS outlier_share
FROM (SELECT *, year(period)::VARCHAR AS year_no FROM outlier_labels WHERE cohort IS NOT NULL) h
GROUP BY CUBE (h.year_no, h.base, h.ac, h.crew_type)
HAVING heads > 0
