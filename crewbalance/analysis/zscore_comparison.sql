-- The distribution of z-scores per aircraft and crew type, beside the normal curve and the fixed rule.
WITH bins AS (
    SELECT ac, crew_type, least(greatest(floor(2 * zscore), -8), 7)::INT AS z_bin, count(*) AS heads,
           count(*) FILTER (label_fixed != 'distributedExponent') AS fixed_outliers,
           min(abs(hours - average)) AS min_gap, max(abs(hours - average)) AS max_gap
    FROM outlier_labels
    WHERE zscore IS NOT NULL
    GROUP BY ALL
), normal AS (
    -- The normal density, integrated by the midpoint rule.
    SELECT least(greatest(floor(2 * z), -8), 7)::INT AS z_bin,
           fsum(exp(-z * z / 2)) / sqrt(2 * pi()) / 50000 AS normal_share
    FROM (SELECT (range + 0.5::DOUBLE) / 50000 AS z FROM range(-450000, 450000))
    GROUP BY ALL
)
SELECT ac, crew_type, z_bin, heads, fixed_outliers, heads / sum(heads) OVER (PARTITION BY ac, crew_type) AS share,
       normal_share, min_gap, max_gap
FROM bins JOIN normal USING (z_bin)
