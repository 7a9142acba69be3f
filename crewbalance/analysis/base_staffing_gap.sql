-- The people each base should gain or give up: heads shared by hours, by largest remainder.
WITH claims AS (
    SELECT period, ac, pos, base, count(*) AS heads, sum(c) / 100 AS hours,
           (sum(c) * sum(count(*)) OVER bases) // sum(sum(c)) OVER bases AS whole,
           (sum(c) * sum(count(*)) OVER bases) % sum(sum(c)) OVER bases AS remainder
    FROM primary_heads
    GROUP BY period, ac, pos, base
    WINDOW bases AS (PARTITION BY period, ac, pos)
)
SELECT period, ac, pos, base, heads, hours, hours / heads AS hours_per_head,
       (whole + (row_number() OVER (PARTITION BY period, ac, pos ORDER BY remainder DESC, base)
                 <= sum(heads - whole) OVER (PARTITION BY period, ac, pos))::INT)::BIGINT AS fair_heads,
       fair_heads - heads AS gap
FROM claims
