-- One head per assignable person and month, with hours and excess in hundredths.
SELECT *, round(hours * 100)::HUGEINT AS c, c - round(average * 100)::HUGEINT AS excess,
       label_fixed != 'distributedExponent' AS flagged
FROM outlier_labels
WHERE is_primary
