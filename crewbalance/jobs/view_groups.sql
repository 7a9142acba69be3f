-- The figures that both KPI reports share, per peer group and per crew type.
WITH counted AS (
    SELECT "YEAR", "MONTH", BASE, AC, POS, "union", aircrewType,
           count(*) FILTER (assignableValidation = 'assignable') AS totalExponent,
           sum(round(totalFlightHour * 100)) / 100 AS totalBlockHour,
           sum(round(totalFlightHour * 100)) / (100 * count(*)) AS mean_hours,
           round_even(sum(round(standardDeviation * 100)) / (100 * count(*)) * 100, 0) / 100 AS mean_sd,
           count_if(COLUMNS('outlierType(.*)') = 'outlierAbove')::BIGINT AS "totalOutlierAboveSD\1",
           count_if(COLUMNS('outlierType(.*)') = 'outlierBelow')::BIGINT AS "totalOutlierBelowSD\1",
           count_if(COLUMNS('outlierType(.*)') = 'distributedExponent')::BIGINT AS "totalDistributedExponentSD\1"
    FROM outlier_view_report
    GROUP BY "YEAR", "MONTH", GROUPING SETS ((BASE, AC, POS, "union"), (aircrewType))
)
SELECT *,
       round_even(COLUMNS('totalOutlierAbove(.*)') / nullif(totalExponent, 0) * 100 * 100, 0) / 100
           AS "outlierAbovePerc\1",
       round_even(COLUMNS('totalOutlierBelow(.*)') / nullif(totalExponent, 0) * 100 * 100, 0) / 100
           AS "outlierBelowPerc\1",
       round_even(COLUMNS('totalDistributedExponent(.*)') / nullif(totalExponent, 0) * 100 * 100, 0) / 100
           AS "distributedExponentPerc\1"
FROM counted
