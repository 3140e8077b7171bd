-- Clamped delay over known delays per aircraft, truncated.
WITH f AS (
  SELECT tail_num,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
)
SELECT tail_num, (sum(CASE WHEN d < 0 THEN 0 ELSE d END) // count(*))::BIGINT AS avg_delay
FROM f WHERE d IS NOT NULL GROUP BY tail_num
